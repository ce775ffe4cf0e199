"""Session defaults and the shared state folder used for saved tables and models."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

STATE_SUBDIR = "quarry_state"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators are tuned for.

    AQE stays on so shuffles are coalesced and skewed joins split at run time;
    the session time zone is UTC so timestamp arithmetic is stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_dir(spark: SparkSession) -> str:
    """Shared folder for tables and models this library writes.

    The cluster's checkpoint folder is preferred because every executor can
    reach it; without one the warehouse folder is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return f"{path.rstrip('/')}/{STATE_SUBDIR}"


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str, spark: SparkSession | None = None,
                location: str | None = None) -> DataFrame:
    """Write a result as Parquet into a fresh folder and return it read back.

    Each run gets its own folder, so nothing earlier is overwritten or deleted.
    """
    spark = spark or df.sparkSession
    base = location or f"{state_dir(spark)}/tables"
    path = f"{base.rstrip('/')}/{name}/run={new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ship_with_tasks(module) -> None:
    """Send a module's Python functions to executors by value.

    Pandas UDFs defined in this package then run on executors where the
    package is not installed; everything else they use (pandas, numpy) is
    imported there by name as usual.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
