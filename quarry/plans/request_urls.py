"""Jobs over the fetchers' HTTP request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.urls import canonical_url_counts as count_urls
from quarry.sources.tables import read_table


def canonical_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per canonical URL and per host of the request log."""
    return count_urls(read_table(spark, base_dir, "request_log"), "url")
