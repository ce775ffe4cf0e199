"""Features derived from the current loan applications, ready to join with other features by application id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quantiles import wide_quantiles
from quarry.plans.loan_records import CURRENT_LOAN_APPLICATIONS_SQL, current_loan_applications
from quarry.session import write_table

RATIOS = {"loan_to_income": ("loan_amount", "income"), "loan_to_value": ("loan_amount", "property_value"),
          "charge_ratio": ("Upfront_charges", "loan_amount")}
LOGARITHMS = ("loan_amount", "income", "property_value", "Upfront_charges")
MAY_BE_MISSING = ("loan_limit", "loan_purpose", "rate_of_interest", "term", "Upfront_charges")

DERIVE_LOAN_FEATURES_SQL = f"""
WITH c AS ({CURRENT_LOAN_APPLICATIONS_SQL}),
cuts AS (SELECT quantile_cont(income, [0.25, 0.5, 0.75]) AS cuts FROM c),
means AS (SELECT loan_limit, avg(loan_amount) AS limit_mean_amount FROM c GROUP BY loan_limit)
SELECT id, {", ".join(f"{a} / nullif({b}, 0) AS {name}" for name, (a, b) in RATIOS.items())},
  CASE WHEN income IS NOT NULL THEN CAST(1 + (income > cuts[1])::INT + (income > cuts[2])::INT + (income > cuts[3])::INT AS INTEGER) END AS income_bin, limit_mean_amount,
  {", ".join(f"CASE WHEN {name} > -1 THEN ln(1 + {name}) END AS log_{name.lower()}" for name in LOGARITHMS)},
  {", ".join(f"c.{name} IS NULL AS {name.lower()}_missing" for name in MAY_BE_MISSING)}, status
FROM c CROSS JOIN cuts JOIN means ON c.loan_limit IS NOT DISTINCT FROM means.loan_limit
"""


def quartile_bin(value: Column, quartiles: list[float | None]) -> Column:
    """One more than the number of quartiles below a value; null for null."""
    return F.lit(1) + sum((F.when(value > F.lit(cut).cast("double"), 1).when(value.isNotNull(), 0) for cut in quartiles), F.lit(0))


def derive_features(applications: DataFrame) -> DataFrame:
    """Ratios, an income bin, a group mean, logarithms and missing flags for each application.

    Ratios with a missing part or a divisor of 0 are null, as are logarithms of values that have none. Applications
    without a loan limit are a group of their own.
    """
    quartiles = wide_quantiles(applications.select(F.col("income").alias("v")), [], [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).first()
    means = applications.groupBy(F.col("loan_limit").alias("limit")).agg(F.avg("loan_amount").alias("limit_mean_amount"))
    features = {name: F.col(a) / F.nullif(F.col(b), F.lit(0)) for name, (a, b) in RATIOS.items()}
    features["income_bin"] = quartile_bin(F.col("income"), list(quartiles or [None] * 3))
    features["limit_mean_amount"] = F.col("limit_mean_amount")
    features |= {f"log_{name.lower()}": F.when(F.col(name) > -1, F.log1p(name)) for name in LOGARITHMS}
    features |= {f"{name.lower()}_missing": F.col(name).isNull() for name in MAY_BE_MISSING}
    return applications.join(means, F.col("loan_limit").eqNullSafe(F.col("limit"))).select(
        "id", *[value.alias(name) for name, value in features.items()], "status")


def derive_loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The derived features of every current loan application, written as a table."""
    return write_table(derive_features(current_loan_applications(spark, base_dir)), "loan_features")
