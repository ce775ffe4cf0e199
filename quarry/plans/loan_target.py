"""Target analysis jobs: status of loan applications, outcomes of student records,
and target detection over every raw table of the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile as P
from quarry.operators import target as T
from quarry.operators.schema import column_roles as schema_roles
from quarry.operators.schema import string_columns
from quarry.plans.common import SERVICE_TABLES, loans, students, union_all
from quarry.sources.tables import read_table

TARGET = "status"

TARGET_DISTRIBUTION_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / (SELECT count(*) FROM loan_applications) AS pct
FROM loan_applications WHERE status IS NOT NULL GROUP BY status
"""

IMBALANCE_RATIO_SQL = """
WITH c AS (SELECT status, count(*) AS n FROM loan_applications WHERE status IS NOT NULL GROUP BY status)
SELECT CAST(count(*) AS INTEGER) AS n_classes, CAST(max(n) AS BIGINT) AS majority_count,
       CAST(min(n) AS BIGINT) AS minority_count, max(n) / min(n) AS ratio,
       CASE WHEN max(n) / min(n) > 3 THEN 'significant' WHEN max(n) / min(n) > 1.5 THEN 'moderate'
            ELSE 'balanced' END AS level
FROM c HAVING count(*) >= 2
"""

INCOME_BY_STATUS_SQL = """
SELECT status, avg(income) AS mean, quantile_cont(income, 0.5) AS median, stddev_samp(income) AS std,
       CAST(count(income) AS BIGINT) AS count
FROM loan_applications WHERE status IS NOT NULL GROUP BY status
"""

INCOME_WELCH_TTEST_SQL = """
WITH g AS (
  SELECT status AS g, count(*) AS n, avg(income) AS m, var_samp(income) AS v
  FROM loan_applications WHERE status IS NOT NULL AND income IS NOT NULL GROUP BY status
), o AS (
  SELECT count(*) AS k, min(g) AS group_a, max(g) AS group_b, arg_min(n, g) AS n_a, arg_max(n, g) AS n_b,
         arg_min(m, g) AS m_a, arg_max(m, g) AS m_b, arg_min(v, g) AS v_a, arg_max(v, g) AS v_b
  FROM g
)
SELECT group_a, group_b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b,
       (m_a - m_b) / sqrt(v_a / n_a + v_b / n_b) AS t,
       power(v_a / n_a + v_b / n_b, 2) / (power(v_a / n_a, 2) / (n_a - 1) + power(v_b / n_b, 2) / (n_b - 1)) AS df
FROM o WHERE k = 2 AND n_a > 1 AND n_b > 1
"""

STATUS_CORRELATION_SQL = """
WITH r AS (
  SELECT * FROM (VALUES
    ('id', 0, (SELECT CASE WHEN regr_sxx(status, id) > 0 AND regr_syy(status, id) > 0 THEN regr_sxy(status, id) / sqrt(regr_sxx(status, id) * regr_syy(status, id)) END FROM loan_applications)),
    ('year', 1, (SELECT CASE WHEN regr_sxx(status, year) > 0 AND regr_syy(status, year) > 0 THEN regr_sxy(status, year) / sqrt(regr_sxx(status, year) * regr_syy(status, year)) END FROM loan_applications)),
    ('branch_id', 2, (SELECT CASE WHEN regr_sxx(status, branch_id) > 0 AND regr_syy(status, branch_id) > 0 THEN regr_sxy(status, branch_id) / sqrt(regr_sxx(status, branch_id) * regr_syy(status, branch_id)) END FROM loan_applications)),
    ('loan_amount', 3, (SELECT CASE WHEN regr_sxx(status, loan_amount) > 0 AND regr_syy(status, loan_amount) > 0 THEN regr_sxy(status, loan_amount) / sqrt(regr_sxx(status, loan_amount) * regr_syy(status, loan_amount)) END FROM loan_applications)),
    ('rate_of_interest', 4, (SELECT CASE WHEN regr_sxx(status, rate_of_interest) > 0 AND regr_syy(status, rate_of_interest) > 0 THEN regr_sxy(status, rate_of_interest) / sqrt(regr_sxx(status, rate_of_interest) * regr_syy(status, rate_of_interest)) END FROM loan_applications)),
    ('term', 5, (SELECT CASE WHEN regr_sxx(status, term) > 0 AND regr_syy(status, term) > 0 THEN regr_sxy(status, term) / sqrt(regr_sxx(status, term) * regr_syy(status, term)) END FROM loan_applications)),
    ('Upfront_charges', 6, (SELECT CASE WHEN regr_sxx(status, "Upfront_charges") > 0 AND regr_syy(status, "Upfront_charges") > 0 THEN regr_sxy(status, "Upfront_charges") / sqrt(regr_sxx(status, "Upfront_charges") * regr_syy(status, "Upfront_charges")) END FROM loan_applications)),
    ('property_value', 7, (SELECT CASE WHEN regr_sxx(status, property_value) > 0 AND regr_syy(status, property_value) > 0 THEN regr_sxy(status, property_value) / sqrt(regr_sxx(status, property_value) * regr_syy(status, property_value)) END FROM loan_applications)),
    ('income', 8, (SELECT CASE WHEN regr_sxx(status, income) > 0 AND regr_syy(status, income) > 0 THEN regr_sxy(status, income) / sqrt(regr_sxx(status, income) * regr_syy(status, income)) END FROM loan_applications)),
    ('credit_score', 9, (SELECT CASE WHEN regr_sxx(status, credit_score) > 0 AND regr_syy(status, credit_score) > 0 THEN regr_sxy(status, credit_score) / sqrt(regr_sxx(status, credit_score) * regr_syy(status, credit_score)) END FROM loan_applications))
  ) t(column_name, ordinal, r)
)
SELECT column_name, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, ordinal) AS INTEGER) AS rank,
       CASE WHEN abs(r) > 0.5 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' WHEN abs(r) > 0.1 THEN 'weak'
            ELSE 'negligible' END AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM r WHERE r IS NOT NULL
"""

CONDITIONAL_PROBABILITY_SQL = """
WITH long AS (
  SELECT 'id' AS column_name, 0 AS ordinal, CAST(id AS DOUBLE) AS x, status FROM loan_applications UNION ALL
  SELECT 'year', 1, CAST(year AS DOUBLE), status FROM loan_applications UNION ALL
  SELECT 'branch_id', 2, CAST(branch_id AS DOUBLE), status FROM loan_applications UNION ALL
  SELECT 'loan_amount', 3, loan_amount, status FROM loan_applications UNION ALL
  SELECT 'rate_of_interest', 4, rate_of_interest, status FROM loan_applications
), med AS (
  SELECT column_name, quantile_cont(x, 0.5) AS median FROM long WHERE x IS NOT NULL GROUP BY column_name
), cls AS (
  SELECT status AS cls, row_number() OVER (ORDER BY count(*) DESC, status) AS class_rank
  FROM loan_applications WHERE status IS NOT NULL GROUP BY status
  QUALIFY class_rank <= 2
), rates AS (
  SELECT l.column_name, l.ordinal, c.cls AS status, c.class_rank, m.median,
         100.0 * count_if(l.x >= m.median AND l.status = c.cls) / nullif(count_if(l.x >= m.median), 0) AS rate_above,
         100.0 * count_if(l.x < m.median AND l.status = c.cls) / nullif(count_if(l.x < m.median), 0) AS rate_below
  FROM long l JOIN med m USING (column_name) CROSS JOIN cls c
  WHERE l.x IS NOT NULL
  GROUP BY l.column_name, l.ordinal, c.cls, c.class_rank, m.median
)
SELECT CAST(row_number() OVER (ORDER BY ordinal, class_rank) AS INTEGER) AS position, column_name, status, median,
       rate_above, rate_below
FROM rates
WHERE rate_above IS NOT NULL AND rate_below IS NOT NULL AND abs(rate_above - rate_below) > 3
QUALIFY position <= 10
"""

CATEGORY_PROBABILITIES_SQL = """
WITH long AS (
  SELECT 'loan_limit' AS column_name, loan_limit AS value FROM loan_applications UNION ALL
  SELECT 'gender', gender FROM loan_applications UNION ALL
  SELECT 'loan_type', loan_type FROM loan_applications
), f AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "binary") AS rank FROM f)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count,
       100.0 * count / (SELECT count(*) FROM loan_applications) AS pct
FROM r WHERE rank <= 5
"""

TARGET_DRIVERS_SQL = """
SELECT status, 'id' AS column_name, avg(id) AS mean, CAST(count(id) AS BIGINT) AS count FROM loan_applications WHERE status IS NOT NULL GROUP BY status UNION ALL
SELECT status, 'year', avg(year), CAST(count(year) AS BIGINT) FROM loan_applications WHERE status IS NOT NULL GROUP BY status UNION ALL
SELECT status, 'branch_id', avg(branch_id), CAST(count(branch_id) AS BIGINT) FROM loan_applications WHERE status IS NOT NULL GROUP BY status UNION ALL
SELECT status, 'loan_amount', avg(loan_amount), CAST(count(loan_amount) AS BIGINT) FROM loan_applications WHERE status IS NOT NULL GROUP BY status UNION ALL
SELECT status, 'rate_of_interest', avg(rate_of_interest), CAST(count(rate_of_interest) AS BIGINT) FROM loan_applications WHERE status IS NOT NULL GROUP BY status UNION ALL
SELECT status, 'term', avg(term), CAST(count(term) AS BIGINT) FROM loan_applications WHERE status IS NOT NULL GROUP BY status
"""

REGION_VALUE_COUNT_SQL = """
SELECT 'region' AS column_name, 'north' AS value,
       CAST(count_if(region = 'north') AS BIGINT) AS n_equal, 100.0 * count_if(region = 'north') / count(*) AS pct_equal,
       CAST(count(*) - count_if(region = 'north') AS BIGINT) AS n_not_equal,
       100.0 * (count(*) - count_if(region = 'north')) / count(*) AS pct_not_equal
FROM loan_applications
"""

DEFAULT_RATE_BY_BRANCH_SQL = """
SELECT branch_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(status) AS BIGINT) AS n_known,
       CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS n_default,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE status = 1)) / count(status) END AS default_rate
FROM loan_applications GROUP BY branch_id
"""

STUDENT_OUTCOME_SQL = r"""
WITH w AS (
  SELECT list_filter(regexp_split_to_array(lower(trim(result)), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS rw,
         lower(trim(backlog)) AS bl,
         list_filter(regexp_split_to_array(lower(trim(placement)), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS pw,
         marks
  FROM students
), f AS (
  SELECT coalesce(list_has_any(rw, ['pass', 'passed', 'clear', 'cleared']) AND NOT list_contains(rw, 'not'), false) AS passing,
         coalesce(bl IN ('0', 'no', 'none', 'clear'), false) AS clear,
         coalesce(list_has_any(pw, ['placed', 'yes', '1']) AND NOT list_has_any(pw, ['not', 'no']), false) AS placed,
         marks
  FROM w
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, 100.0 * count_if(passing) / count(*) AS pass_pct,
       100.0 * count_if(passing AND clear) / count(*) AS pass_without_backlog_pct,
       100.0 * count_if(placed) / count(*) AS placed_pct,
       avg(marks) AS marks_mean, max(marks) AS marks_max, min(marks) AS marks_min
FROM f
"""


def target_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each status class among all applications."""
    return T.target_distribution(loans(spark, base_dir), TARGET)


def imbalance_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest over smallest status class and its label."""
    return T.imbalance_ratio(loans(spark, base_dir), TARGET)


def group_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income of defaulters and non-defaulters: mean, median, std, count."""
    return T.group_comparison(loans(spark, base_dir), "income", TARGET)


def welch_ttest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t-test of income between status 0 and 1."""
    return T.welch_ttest(loans(spark, base_dir), "income", TARGET)


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each numeric loan column with status, strongest first."""
    return T.target_correlation(loans(spark, base_dir), TARGET)


def conditional_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status rates above versus below the median of the first numeric columns."""
    return T.conditional_probability(loans(spark, base_dir), TARGET)


def category_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of the five most frequent values of the first three text columns."""
    df = loans(spark, base_dir)
    return P.category_shares(df, string_columns(df)[:3], 5)


def target_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the first six numeric features per status class."""
    return T.target_drivers(loans(spark, base_dir), TARGET, 6)


def value_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications in region 'north' and the rest."""
    return T.value_count(loans(spark, base_dir), "region", "north")


def default_rate_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications and default rate per branch."""
    return T.rate_by_group(loans(spark, base_dir), "branch_id", TARGET, 1)


def infer_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression or classification for every loan column taken as a target."""
    return T.infer_task(loans(spark, base_dir))


def detect_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely target column and task of each raw table of the service."""
    return union_all([T.detect_target(read_table(spark, base_dir, t), t) for t in SERVICE_TABLES])


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type and role of every column of every raw table (schemas only)."""
    return union_all([schema_roles(read_table(spark, base_dir, t), t) for t in SERVICE_TABLES])


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row repeats in every raw table of the service."""
    return union_all([P.duplicate_rows(read_table(spark, base_dir, t), t) for t in SERVICE_TABLES])


def student_outcome_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass, no-backlog and placement rates and marks statistics of the students."""
    df = students(spark, base_dir)
    passing = T.has_word(F.col("result"), ["pass", "passed", "clear", "cleared"]) & ~T.has_word(F.col("result"), ["not"])
    clear = F.coalesce(F.lower(F.trim("backlog")).isin("0", "no", "none", "clear"), F.lit(False))
    placed = T.has_word(F.col("placement"), ["placed", "yes", "1"]) & ~T.has_word(F.col("placement"), ["not", "no"])
    n = F.count(F.lit(1))
    return df.agg(
        n.cast("bigint").alias("n_rows"),
        F.try_divide(100.0 * F.count_if(passing), n).alias("pass_pct"),
        F.try_divide(100.0 * F.count_if(passing & clear), n).alias("pass_without_backlog_pct"),
        F.try_divide(100.0 * F.count_if(placed), n).alias("placed_pct"),
        F.avg("marks").alias("marks_mean"), F.max("marks").alias("marks_max"), F.min("marks").alias("marks_min"))
