"""Continuous scoring of arriving loan applications with a saved preparation and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.loan_models import default_run, score_table
from quarry.streaming.sources import read_sink, read_stream, run_to_end, stream_paths

SCORE_OUT = "id long, received_at timestamp_ntz, probability double, prediction int"


def score_stream(spark: SparkSession, base_dir: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append a score for every application that arrives; progress lives in the checkpoint.

    The preparation and model are loaded once on the driver; scoring is a
    stateless projection, so each micro-batch is scored independently and the
    file sink commits it exactly once.
    """
    run = default_run(spark, base_dir)
    stream = read_stream(spark, base_dir, "loan_applications", max_files_per_trigger)
    run_to_end(score_table(run, stream, ["id", "received_at"]), sink, checkpoint)


def score_application_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score loan_applications as a stream and return all scores so far. A new model starts a stream of its own."""
    sink, checkpoint = stream_paths(spark, "score_application_stream", base_dir, default_run(spark, base_dir).path)
    score_stream(spark, base_dir, sink, checkpoint)
    return read_sink(spark, sink, SCORE_OUT)
