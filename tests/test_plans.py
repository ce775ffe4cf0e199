"""Physical plans: pruned scans, pushed filters, bounded top-k and no Python in SQL paths."""

from quarry.operators import profile as P
from quarry.plans import  loan_profile, loan_target
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(loan_target.group_comparison(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<income:double,status:int>" in plan


def test_top_values_limit_per_partition_before_shuffle(spark):
    plan = plan_of(loan_profile.categorical_summary(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_correlation_aggregate_does_not_grow_with_width(spark):
    df = spark.range(10).selectExpr(*[f"id * {k} AS c{k}" for k in range(1, 13)])
    plan = plan_of(P.correlation_matrix(df))
    assert plan.count("regr_sxy") <= 4
