"""Jobs that bring the stored loan applications into one row per application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import q
from quarry.plans.common import LOANS
from quarry.session import write_table
from quarry.sources.tables import read_table

#: Text columns with few values, whose spellings are unified.
CATEGORIES = ("loan_limit", "gender", "loan_type", "loan_purpose", "age_band", "region", "occupancy_type")
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
SPLIT_SEED = 42
MIN_APPLICATIONS = 10

_SPACES = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
CURRENT_LOAN_APPLICATIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM loan_applications) QUALIFY received_at = max(received_at) OVER (PARTITION BY id)
)
SELECT * REPLACE ({", ".join(f"regexp_replace(lower({c}), '^{_SPACES}|{_SPACES}$', '', 'g') AS {c}" for c in CATEGORIES)})
FROM latest QUALIFY count(*) OVER (PARTITION BY id) = 1
"""

TRAIN_TEST_SPLIT_STRATIFIED_SQL = f"""
WITH applications AS (
  SELECT id, arg_max(status, (received_at, status)) AS status FROM loan_applications WHERE status IS NOT NULL GROUP BY id
)
SELECT id, status, row_number() OVER (PARTITION BY status ORDER BY md5('{SPLIT_SEED}:' || id))
                   <= ceil(count(*) OVER (PARTITION BY status) / 4) AS is_test
FROM applications
"""


def latest_versions(rows: DataFrame, key: str, received: str) -> DataFrame:
    """The row with the latest `received` of each key; keys whose latest rows differ in any column have none.

    One aggregation keeps the largest and the smallest of a key's latest rows, so often repeated keys are combined
    before the shuffle.
    """
    whole = F.struct(*[q(name) for name in rows.columns])
    age = F.lit("9999-12-31").cast("timestamp_ntz") - q(received).cast("timestamp_ntz")
    found = rows.groupBy(q(key).alias("_key")).agg(
        F.max(F.struct(q(received), whole.alias("row"))).alias("high"),
        F.min(F.struct(q(received).isNull(), age, whole.alias("row"))).alias("low"))
    return found.where(F.col("high.row").eqNullSafe(F.col("low.row"))).select("high.row.*")


def current_loan_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per application, with unified category spellings, written as a table.

    Applications whose latest rows contradict each other are left out; all their rows go to a table of their own.
    """
    rows = read_table(spark, base_dir, LOANS, nan_as_null=False)
    clean = {name: F.regexp_replace(F.lower(q(name)), EDGE_SPACE, "") for name in CATEGORIES}
    current = write_table(latest_versions(rows, "id", "received_at").withColumns(clean), "current_loan_applications")
    known = current.select(F.col("id").alias("known_id"))
    write_table(rows.join(known, rows["id"].eqNullSafe(known["known_id"]), "left_anti"), "contradictory_loan_applications")
    return current


def stratified_split(labelled: DataFrame, key: str, label: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `is_test`: in each class, the first quarter of the rows by a hash of seed and key.

    Places are counted within ranges of the hash and shifted by the sizes of the ranges before, so that no class is
    ordered in one task.
    """
    hashed = labelled.withColumn("_hash", F.md5(F.concat(F.lit(f"{seed}:"), q(key).cast("string"))))
    hashed = hashed.withColumn("_range", F.substring("_hash", 1, 4))
    sizes = hashed.groupBy(label, "_range").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(label)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(label, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.ceil(F.sum("_n").over(whole) / 4).alias("_quota"))
    place = F.row_number().over(Window.partitionBy(label, "_range").orderBy("_hash", key))
    placed = hashed.withColumn("_place", place).join(sizes, [label, "_range"])
    return placed.select(*labelled.columns, (F.col("_before") + F.col("_place") <= F.col("_quota")).alias("is_test"))


def train_test_split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 75/25 split of the applications with a known status that keeps each status' share."""
    rows = read_table(spark, base_dir, LOANS).where("status is not null")
    applications = rows.groupBy("id").agg(F.max_by("status", F.struct("received_at", "status")).alias("status"))
    if len(applications.limit(MIN_APPLICATIONS).collect()) < MIN_APPLICATIONS:
        raise ValueError(f"fewer than {MIN_APPLICATIONS} applications with a status to split")
    return stratified_split(applications, "id", "status")
