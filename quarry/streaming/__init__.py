"""Structured Streaming jobs: stateful change-event cleaning and continuous scoring.

Every stream writes to a file sink with a checkpoint, so a stopped job resumes
where it left off without losing or repeating output. Event-time operators emit
results once the watermark has passed them; `drain` helpers finish a bounded
replay by running the batch operator over the input the stream still holds.
"""
