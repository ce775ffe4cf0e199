"""Builders for expected-result SQL (DuckDB dialect) over wide column lists.

Profiles repeat one block per column; writing those by hand would be hundreds
of near-identical lines, so they are generated from the column lists here.
"""

from __future__ import annotations

NUMERIC_TYPES = {"bigint", "int", "double", "float", "smallint", "tinyint"}


def qi(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per-column profile of `table`; columns are (name, spark type) in table order."""
    blocks = []
    for i, (name, dt) in enumerate(columns):
        c = qi(name)
        role = "numeric" if dt in NUMERIC_TYPES else ("categorical" if dt == "string" else "other")
        if role == "numeric":
            x = f"CAST({c} AS DOUBLE)"
            fences = (f"(SELECT quantile_cont({x}, 0.25) - 1.5 * (quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)) AS lo, "
                      f"quantile_cont({x}, 0.75) + 1.5 * (quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)) AS hi "
                      f"FROM {table})")
            stats = f"""
  avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min,
  quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q75,
  max({x}) AS max,
  CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0 ELSE skewness({x}) END AS skew,
  CASE WHEN count({x}) < 4 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0 ELSE kurtosis({x}) END AS kurtosis,
  (SELECT v FROM (SELECT {x} AS v, count(*) AS k FROM {table} WHERE {c} IS NOT NULL GROUP BY 1)
     ORDER BY k DESC, v ASC LIMIT 1) AS mode,
  count(*) FILTER (WHERE {x} = 0) AS n_zeros, count(*) FILTER (WHERE {x} < 0) AS n_negatives,
  (SELECT count(*) FROM {table}, {fences} f WHERE {x} < f.lo OR {x} > f.hi) AS n_outliers"""
        else:
            stats = """
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25,
  NULL::DOUBLE AS median, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, NULL::DOUBLE AS skew,
  NULL::DOUBLE AS kurtosis, NULL::DOUBLE AS mode, NULL::BIGINT AS n_zeros, NULL::BIGINT AS n_negatives,
  NULL::BIGINT AS n_outliers"""
        blocks.append(f"""SELECT '{name}' AS column_name, {i} AS ordinal, '{dt}' AS dtype, '{role}' AS role,
  count(*) FILTER (WHERE {c} IS NULL) AS n_missing, 100.0 * (count(*) FILTER (WHERE {c} IS NULL)) / count(*) AS pct_missing,
  count(DISTINCT {c}) AS n_distinct,{stats}
FROM {table}""")
    body = "\nUNION ALL\n".join(blocks)
    return f"""WITH p AS (
{body}
)
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, dtype, role, CAST(n_missing AS BIGINT) AS n_missing,
  pct_missing, CAST(n_distinct AS BIGINT) AS n_distinct, mean, std, min, q25, median, q75, max, skew, kurtosis,
  mode, CAST(n_zeros AS BIGINT) AS n_zeros, CAST(n_negatives AS BIGINT) AS n_negatives,
  q25 - 1.5 * (q75 - q25) AS lower_bound, q75 + 1.5 * (q75 - q25) AS upper_bound,
  CAST(n_outliers AS BIGINT) AS n_outliers
FROM p"""


def describe_sql(table: str, columns: list[str]) -> str:
    blocks = []
    for name in columns:
        x = f"CAST({qi(name)} AS DOUBLE)"
        blocks.append(f"""SELECT '{name}' AS column_name, count({x}) AS count, avg({x}) AS mean,
  stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q25,
  quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q75, max({x}) AS max
FROM {table}""")
    return "\nUNION ALL\n".join(blocks)


def box_sql(table: str, columns: list[str]) -> str:
    blocks = []
    for name in columns:
        x = f"CAST({qi(name)} AS DOUBLE)"
        blocks.append(f"""SELECT '{name}' AS column_name, q.q25, q.median, q.q75,
  (SELECT min({x}) FROM {table} WHERE {x} >= q.q25 - 1.5 * (q.q75 - q.q25)) AS whisker_low,
  (SELECT max({x}) FROM {table} WHERE {x} <= q.q75 + 1.5 * (q.q75 - q.q25)) AS whisker_high,
  (SELECT count(*) FROM {table} WHERE {x} < q.q25 - 1.5 * (q.q75 - q.q25)
                                   OR {x} > q.q75 + 1.5 * (q.q75 - q.q25)) AS n_beyond
FROM (SELECT quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS median,
             quantile_cont({x}, 0.75) AS q75 FROM {table}) q""")
    return "\nUNION ALL\n".join(blocks)


def correlation_sql(table: str, columns: list[str]) -> str:
    blocks = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            x, y = f"CAST({qi(a)} AS DOUBLE)", f"CAST({qi(b)} AS DOUBLE)"
            blocks.append(f"""SELECT '{a}' AS col1, '{b}' AS col2, CAST(regr_count({y}, {x}) AS BIGINT) AS n_pairs,
  CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r
FROM {table}""")
    return "\nUNION ALL\n".join(blocks)


def skew_sql(table: str, columns: list[str]) -> str:
    blocks = []
    for name in columns:
        x = f"CAST({qi(name)} AS DOUBLE)"
        blocks.append(f"""SELECT '{name}' AS column_name,
  CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0 ELSE skewness({x}) END AS skew
FROM {table}""")
    return "\nUNION ALL\n".join(blocks)
