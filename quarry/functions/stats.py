"""Statistical column expressions, all built from Spark's own aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def sample_skewness(c: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1; NULL under 3 values, 0 for a constant column.

    Spark's `skewness` is the population g1; G1 = g1 * sqrt(n(n-1)) / (n-2).
    """
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.min(c) == F.max(c), F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def sample_kurtosis(c: Column) -> Column:
    """Bias-corrected excess kurtosis G2; NULL under 4 values, 0 for a constant column.

    Spark's `kurtosis` is the population excess g2; G2 = (n-1)((n+1)g2 + 6) / ((n-2)(n-3)).
    """
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(F.min(c) == F.max(c), F.lit(0.0))
            .otherwise((n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3))))


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are present; NULL for a constant side or under two pairs.

    Built from the regression aggregates, which skip incomplete pairs and never
    divide by zero the way `corr` does under ANSI mode. A side is constant when
    its smallest and largest paired values are equal, an exact test that merge
    order cannot disturb.
    """
    sxx, syy = F.regr_sxx(b, a), F.regr_syy(b, a)
    r = F.regr_sxy(b, a) / F.sqrt(sxx * syy)
    both = a.isNotNull() & b.isNotNull()
    a_varies = F.min(F.when(both, a)) < F.max(F.when(both, a))
    b_varies = F.min(F.when(both, b)) < F.max(F.when(both, b))
    return F.when((F.regr_count(b, a) >= 2) & a_varies & b_varies & (sxx > 0) & (syy > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def sample_std(c: Column) -> Column:
    """Sample standard deviation; exactly 0 for a constant column."""
    return F.when(F.min(c) == F.max(c), F.when(F.count(c) > 1, F.lit(0.0))).otherwise(F.stddev_samp(c))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with `df` degrees of freedom.

    p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularised incomplete beta,
    evaluated on the executors through commons-math3, which ships with Spark.
    """
    x = df / (df + t * t)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), (df / 2).cast("double"), F.lit(0.5),
    ).cast("double")
