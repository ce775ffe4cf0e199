"""quarry: exploratory data analysis and baseline modelling on Spark.

Every operator takes and returns Spark DataFrames. Profiles, target analyses,
feature preparation, model reports and advice come back as long-form tables
so they can be joined, filtered, written and compared like any other data.
"""

__version__ = "0.1.0"
