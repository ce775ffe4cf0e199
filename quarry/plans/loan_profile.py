"""Profiling jobs over loan applications and student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import profile as P
from quarry.plans.common import loans, students
from quarry.plans.sqlgen import box_sql, correlation_sql, describe_sql, profile_sql, skew_sql
from quarry.session import write_table
from quarry.sources.tables import read_table

# loan_applications columns with their Spark types, in table order.
LOAN_COLUMNS = [
    ("id", "bigint"), ("year", "int"), ("branch_id", "bigint"), ("submitted_at", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"), ("loan_limit", "string"), ("gender", "string"),
    ("loan_type", "string"), ("loan_purpose", "string"), ("loan_amount", "double"),
    ("rate_of_interest", "double"), ("term", "int"), ("Upfront_charges", "double"),
    ("property_value", "double"), ("income", "double"), ("credit_score", "int"), ("age_band", "string"),
    ("region", "string"), ("occupancy_type", "string"), ("applicant_name", "string"), ("notes", "string"),
    ("status", "int"),
]
# students columns with their Spark types, in table order.
STUDENT_COLUMNS = [
    ("student_id", "bigint"), ("cohort_year", "int"), ("programme", "string"), ("marks", "double"),
    ("cgpa", "double"), ("attendance_pct", "double"), ("backlog", "string"), ("result", "string"),
    ("placement", "string"), ("internships", "int"), ("city", "string"),
]
LOAN_NUMERIC = [n for n, t in LOAN_COLUMNS if t in ("bigint", "int", "double")]
STUDENT_NUMERIC = [n for n, t in STUDENT_COLUMNS if t in ("bigint", "int", "double")]

PROFILE_LOAN_APPLICATIONS_SQL = profile_sql("loan_applications", LOAN_COLUMNS)
PROFILE_STUDENTS_SQL = profile_sql("students", STUDENT_COLUMNS)
STUDENT_DESCRIBE_SQL = describe_sql("students", STUDENT_NUMERIC)
LOAN_BOX_SQL = box_sql("loan_applications", LOAN_NUMERIC)
LOAN_CORRELATION_SQL = correlation_sql("loan_applications", LOAN_NUMERIC)
LOAN_SKEW_SHAPE_SQL = f"""
SELECT column_name, skew,
  CASE WHEN skew IS NULL THEN NULL WHEN abs(skew) > 2 THEN 'high' WHEN abs(skew) > 1 THEN 'moderate'
       ELSE 'near normal' END AS shape,
  CASE WHEN skew IS NULL THEN NULL WHEN skew > 0 THEN 'right' WHEN skew < 0 THEN 'left' ELSE 'none' END AS direction
FROM ({skew_sql("loan_applications", LOAN_NUMERIC)})
"""


def high_correlations_sql(table: str, names: list[str]) -> str:
    return f"""
WITH c AS ({correlation_sql(table, names)}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{n}', {i})" for i, n in enumerate(names))}) t(name, i))
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, p1.i, p2.i) AS INTEGER) AS rank, col1, col2, r,
       abs(r) > 0.8 AS strong
FROM c JOIN pos p1 ON p1.name = c.col1 JOIN pos p2 ON p2.name = c.col2
WHERE abs(r) > 0.5
"""


LOAN_HIGH_CORRELATIONS_SQL = high_correlations_sql("loan_applications", LOAN_NUMERIC)

LOAN_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, 22 AS n_columns,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS BIGINT) AS n_duplicates,
  CAST(sum((id IS NULL)::INT + (year IS NULL)::INT + (branch_id IS NULL)::INT + (submitted_at IS NULL)::INT
      + (received_at IS NULL)::INT + (loan_limit IS NULL)::INT + (gender IS NULL)::INT + (loan_type IS NULL)::INT
      + (loan_purpose IS NULL)::INT + (loan_amount IS NULL)::INT + (rate_of_interest IS NULL)::INT
      + (term IS NULL)::INT + ("Upfront_charges" IS NULL)::INT + (property_value IS NULL)::INT
      + (income IS NULL)::INT + (credit_score IS NULL)::INT + (age_band IS NULL)::INT + (region IS NULL)::INT
      + (occupancy_type IS NULL)::INT + (applicant_name IS NULL)::INT + (notes IS NULL)::INT
      + (status IS NULL)::INT) AS BIGINT) AS n_missing,
  CAST(sum(CASE WHEN id IS NULL THEN 0 ELSE 8 END + CASE WHEN year IS NULL THEN 0 ELSE 4 END
      + CASE WHEN branch_id IS NULL THEN 0 ELSE 8 END + CASE WHEN submitted_at IS NULL THEN 0 ELSE 8 END
      + CASE WHEN received_at IS NULL THEN 0 ELSE 8 END + coalesce(strlen(loan_limit), 0)
      + coalesce(strlen(gender), 0) + coalesce(strlen(loan_type), 0)
      + coalesce(strlen(loan_purpose), 0) + CASE WHEN loan_amount IS NULL THEN 0 ELSE 8 END
      + CASE WHEN rate_of_interest IS NULL THEN 0 ELSE 8 END + CASE WHEN term IS NULL THEN 0 ELSE 4 END
      + CASE WHEN "Upfront_charges" IS NULL THEN 0 ELSE 8 END + CASE WHEN property_value IS NULL THEN 0 ELSE 8 END
      + CASE WHEN income IS NULL THEN 0 ELSE 8 END + CASE WHEN credit_score IS NULL THEN 0 ELSE 4 END
      + coalesce(strlen(age_band), 0) + coalesce(strlen(region), 0)
      + coalesce(strlen(occupancy_type), 0) + coalesce(strlen(applicant_name), 0)
      + coalesce(strlen(notes), 0) + CASE WHEN status IS NULL THEN 0 ELSE 4 END) AS BIGINT) AS size_bytes
FROM loan_applications
"""

STUDENT_MISSING_SQL = """
WITH m AS (
  SELECT * FROM (VALUES
    ('student_id', 0), ('cohort_year', 1), ('programme', 2), ('marks', 3), ('cgpa', 4), ('attendance_pct', 5),
    ('backlog', 6), ('result', 7), ('placement', 8), ('internships', 9), ('city', 10)) t(column_name, ordinal)
), c AS (
  SELECT count(*) AS n,
    count_if(student_id IS NULL) AS student_id, count_if(cohort_year IS NULL) AS cohort_year,
    count_if(programme IS NULL) AS programme, count_if(marks IS NULL) AS marks, count_if(cgpa IS NULL) AS cgpa,
    count_if(attendance_pct IS NULL) AS attendance_pct, count_if(backlog IS NULL) AS backlog,
    count_if(result IS NULL) AS result, count_if(placement IS NULL) AS placement,
    count_if(internships IS NULL) AS internships, count_if(city IS NULL) AS city
  FROM students
), l AS (
  SELECT m.column_name, m.ordinal, c.n,
    CASE m.column_name WHEN 'student_id' THEN c.student_id WHEN 'cohort_year' THEN c.cohort_year
      WHEN 'programme' THEN c.programme WHEN 'marks' THEN c.marks WHEN 'cgpa' THEN c.cgpa
      WHEN 'attendance_pct' THEN c.attendance_pct WHEN 'backlog' THEN c.backlog WHEN 'result' THEN c.result
      WHEN 'placement' THEN c.placement WHEN 'internships' THEN c.internships ELSE c.city END AS n_missing
  FROM m, c
)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, 100.0 * n_missing / n AS pct_missing,
  CAST(row_number() OVER (ORDER BY n_missing DESC, ordinal) AS INTEGER) AS rank,
  CAST((SELECT sum(n_missing) FROM l) AS BIGINT) AS total_missing
FROM l WHERE n_missing > 0
"""

LOAN_CATEGORICAL_SUMMARY_SQL = """
WITH long AS (
  SELECT 'loan_limit' AS column_name, loan_limit AS value FROM loan_applications UNION ALL
  SELECT 'gender', gender FROM loan_applications UNION ALL
  SELECT 'loan_type', loan_type FROM loan_applications UNION ALL
  SELECT 'loan_purpose', loan_purpose FROM loan_applications UNION ALL
  SELECT 'age_band', age_band FROM loan_applications UNION ALL
  SELECT 'region', region FROM loan_applications UNION ALL
  SELECT 'occupancy_type', occupancy_type FROM loan_applications UNION ALL
  SELECT 'applicant_name', applicant_name FROM loan_applications UNION ALL
  SELECT 'notes', notes FROM loan_applications
), f AS (
  SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "binary" ASC) AS rank,
         count(*) OVER (PARTITION BY column_name) AS n_distinct
  FROM f
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count,
       CAST(n_distinct AS BIGINT) AS n_distinct
FROM r WHERE rank <= 10
"""

LOAN_OUTLIER_ROWS_SQL = """
WITH b AS (
  SELECT quantile_cont(loan_amount, 0.25) - 1.5 * (quantile_cont(loan_amount, 0.75) - quantile_cont(loan_amount, 0.25)) AS lower_bound,
         quantile_cont(loan_amount, 0.75) + 1.5 * (quantile_cont(loan_amount, 0.75) - quantile_cont(loan_amount, 0.25)) AS upper_bound
  FROM loan_applications
)
SELECT id, received_at, loan_amount, lower_bound, upper_bound
FROM loan_applications, b
WHERE loan_amount < lower_bound OR loan_amount > upper_bound
"""

LOAN_SCATTER_SQL = """
SELECT loan_amount AS x, property_value AS y FROM loan_applications
WHERE loan_amount IS NOT NULL AND property_value IS NOT NULL
"""

INCOME_HISTOGRAM_SQL = """
WITH r AS (SELECT min(income) AS m, max(income) AS mx FROM loan_applications),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
v AS (
  SELECT CASE WHEN r.mx = r.m THEN 0 ELSE least(29, CAST(floor((income - r.m) / ((r.mx - r.m) / 30)) AS INTEGER)) END AS bin
  FROM loan_applications, r WHERE income IS NOT NULL
),
c AS (SELECT bin, count(*) AS count FROM v GROUP BY bin)
SELECT bins.bin,
  CASE WHEN r.mx = r.m THEN r.m ELSE r.m + bins.bin * ((r.mx - r.m) / 30) END AS lower,
  CASE WHEN r.mx = r.m THEN r.m WHEN bins.bin = 29 THEN r.mx ELSE r.m + (bins.bin + 1) * ((r.mx - r.m) / 30) END AS upper,
  CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM bins CROSS JOIN r LEFT JOIN c ON c.bin = bins.bin
WHERE r.m IS NOT NULL AND (r.mx > r.m OR bins.bin = 0)
"""

INCOME_COLUMN_STAT_SQL = """
SELECT 'mean' AS statistic, avg(income) AS value FROM loan_applications UNION ALL
SELECT 'max', max(income) FROM loan_applications UNION ALL
SELECT 'min', min(income) FROM loan_applications UNION ALL
SELECT 'median', quantile_cont(income, 0.5) FROM loan_applications UNION ALL
SELECT 'std', stddev_samp(income) FROM loan_applications UNION ALL
SELECT 'distinct', CAST(count(DISTINCT income) AS DOUBLE) FROM loan_applications
"""

STUDENT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS row_number, *
FROM (SELECT * FROM students ORDER BY student_id LIMIT 10)
"""

APPLICANT_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, applicant_name COLLATE "binary") AS INTEGER) AS rank,
       applicant_name AS value, CAST(count(*) AS BIGINT) AS count
FROM loan_applications WHERE applicant_name IS NOT NULL
GROUP BY applicant_name
ORDER BY rank LIMIT 20
"""

REGION_FIRST_DISTINCT_SQL = """
WITH o AS (
  SELECT region, received_at,
         row_number() OVER (ORDER BY received_at, id, submitted_at) AS pos
  FROM loan_applications
), f AS (
  SELECT region, min(pos) AS first_pos FROM o GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY f.first_pos) AS INTEGER) AS position, f.region AS value,
       o.received_at AS first_received_at
FROM f JOIN o ON o.pos = f.first_pos
ORDER BY f.first_pos LIMIT 10
"""


def profile_loan_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full column profile of loan_applications, written as a table and read back."""
    return write_table(P.column_profile(loans(spark, base_dir)), "profile_loan_applications")


def profile_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full column profile of the student records, written as a table and read back."""
    return write_table(P.column_profile(students(spark, base_dir)), "profile_students")


def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, repeated rows, missing cells and logical bytes of loan_applications."""
    return P.overview(loans(spark, base_dir))


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of students with missing values, largest first, with the table total."""
    return P.missing_report(students(spark, base_dir))


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classic describe table of the numeric student columns, with exact quartiles."""
    return P.describe(students(spark, base_dir))


def categorical_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten values and distinct count of every text column of loan_applications."""
    return P.categorical_summary(loans(spark, base_dir), 10)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of all numeric loan columns."""
    return P.correlation_matrix(loans(spark, base_dir))


def high_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric loan column pairs with abs(r) > 0.5, strongest first."""
    return P.high_correlations(loans(spark, base_dir))


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan applications whose loan_amount is outside the IQR fences."""
    return P.outlier_rows(loans(spark, base_dir), "loan_amount", ["id", "received_at"])


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (loan_amount, property_value) point, the data behind a scatter chart."""
    return P.scatter_points(loans(spark, base_dir), "loan_amount", "property_value")


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income counts in 30 equal-width bins."""
    return P.histogram(loans(spark, base_dir), "income", 30)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of every numeric loan column."""
    return P.box_summary(loans(spark, base_dir))


def distribution_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skewness label and direction of every numeric loan column."""
    return P.distribution_shape(loans(spark, base_dir))


def column_stat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single statistics of income: mean, max, min, median, std, distinct count."""
    return P.column_stat(loans(spark, base_dir), "income")


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten student rows in student_id order."""
    return P.preview(students(spark, base_dir), ["student_id"], 10)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent applicant names."""
    return P.top_values(loans(spark, base_dir), "applicant_name", 20)


def first_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten distinct regions in arrival order, null included."""
    return P.first_distinct(loans(spark, base_dir), "region", ["received_at", "id", "submitted_at"],
                            "received_at", 10)


def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass approximate quartiles of every numeric loan column."""
    return P.approx_quantiles(loans(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct counts of every loan column."""
    return P.approx_distinct_counts(loans(spark, base_dir))


NUMERIC_SUMMARY_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL})
SELECT column_name, mean, std, min, max, n_zeros, n_negatives FROM p WHERE role = 'numeric'"""
QUARTILES_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL})
SELECT column_name, q25, median, q75 FROM p WHERE role = 'numeric'"""
SKEW_KURTOSIS_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL})
SELECT column_name, skew, kurtosis FROM p WHERE role = 'numeric'"""
NUMERIC_MODE_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL})
SELECT column_name, mode FROM p WHERE role = 'numeric'"""
DISTINCT_COUNTS_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL})
SELECT column_name, n_distinct FROM p"""
OUTLIER_SUMMARY_SQL = f"""WITH p AS ({PROFILE_LOAN_APPLICATIONS_SQL}), n AS (SELECT count(*) AS n FROM loan_applications)
SELECT CAST(row_number() OVER (ORDER BY n_outliers DESC, ordinal) AS INTEGER) AS rank, column_name, lower_bound,
       upper_bound, n_outliers, 100.0 * n_outliers / (SELECT n FROM n) AS pct_outliers
FROM p WHERE n_outliers > 0"""


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample std, min, max, zeros and negatives of each numeric loan column."""
    return P.numeric_moments(loans(spark, base_dir), LOAN_NUMERIC, with_brackets=False).select(
        "column_name", "mean", "std", "min", "max", "n_zeros", "n_negatives")


def quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles (linear interpolation) of each numeric loan column."""
    return P.describe(loans(spark, base_dir)).select("column_name", "q25", "median", "q75")


def skew_kurtosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each numeric loan column."""
    return P.numeric_moments(loans(spark, base_dir), LOAN_NUMERIC, with_brackets=False).select("column_name", "skew", "kurtosis")


def numeric_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value (smallest on ties) of each numeric loan column."""
    return P.numeric_modes(loans(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values of every loan column."""
    return P.distinct_counts(loans(spark, base_dir))


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric loan columns with values outside the 1.5·IQR fences, most outliers first."""
    return P.outlier_summary(loans(spark, base_dir))


EVENT_COLUMNS = [("event_id", "bigint"), ("ts", "timestamp_ntz"), ("user_id", "bigint"), ("event_type", "string"),
                 ("value", "double"), ("props", "string")]
PROFILE_EVENTS_SQL = profile_sql("events", EVENT_COLUMNS)


def profile_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full profile of the events table, over numbers, text and times."""
    return P.column_profile(read_table(spark, base_dir, "events"))
