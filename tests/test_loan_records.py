"""One row per application, and a split that keeps class shares."""

from datetime import datetime

from pyspark.sql import functions as F
from quarry.plans import loan_records
from tests.compare import assert_same, data_dir


def test_current_applications_and_split_equal_expected_sql(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        assert_same(loan_records.current_loan_applications(spark, base), loan_records.CURRENT_LOAN_APPLICATIONS_SQL, base, ["id"])
        assert_same(loan_records.train_test_split_stratified(spark, base), loan_records.TRAIN_TEST_SPLIT_STRATIFIED_SQL, base, ["id"])


def test_contradictory_latest_rows_have_no_version(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [(1, old, "a"), (1, new, None), (1, new, None), (2, new, "a"), (2, new, "b"), (3, old, "a"), (3, old, "b"), (3, new, "c")]
    got = loan_records.latest_versions(spark.createDataFrame(rows, "id int, at timestamp_ntz, v string"), "id", "at")
    assert {(r.id, r.v) for r in got.collect()} == {(1, None), (3, "c")}
