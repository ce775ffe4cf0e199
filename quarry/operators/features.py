"""Feature preparation: target filtering, pruning, encoding, imputation, scaling,
the hash split, and a fitted preparation that turns rows into feature vectors.

The fitted state (codes of kept text features, medians, means and deviations)
is bounded by the number of columns times the number of codes per text feature
(at most the cardinality cap), so it is collected once and applied as plain
column expressions: no joins, no Python in the scoring path.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.stats import q
from quarry.operators.profile import _long, _long_keys, _rows
from quarry.operators.quantiles import exact_quantiles, wide_pivot
from quarry.operators.schema import FLOATING, INTEGRAL

MISSING_TEXT = "nan"


def drop_null_target(df: DataFrame, target: str, keep: list[str]) -> DataFrame:
    """Rows with a known target: the `keep` columns plus label = target."""
    return df.where(q(target).isNotNull()).select(*[q(k) for k in keep], q(target).alias("label"))


def prune_features(df: DataFrame, target: str, max_missing_pct: float = 50.0,
                   max_text_distinct: int = 50) -> DataFrame:
    """Which columns stay as features over rows with a known target, and why others go.

    Rules in order: 'missing' above `max_missing_pct` percent null; 'high_cardinality'
    for text with more than `max_text_distinct` values; 'not_numeric' for types
    that are neither numbers nor text. One distinct count pass via a frequency table.
    """
    labelled = df.where(q(target).isNotNull())
    fields = [f for f in df.schema.fields if f.name != target]
    names = [f.name for f in fields]
    counts = labelled.agg(F.count(F.lit(1)).alias("N"),
                          *[F.count_if(q(n).isNull()).alias(f"m{i}") for i, n in enumerate(names)])
    miss = _rows(counts, [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("ordinal"),
                                   F.try_divide(100.0 * F.col(f"m{i}"), F.col("N")).alias("pct_missing"))
                          for i, n in enumerate(names)])
    freq = _long_keys(labelled, names).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    nd = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    kinds = df.sparkSession.createDataFrame(
        [(f.name, "numeric" if isinstance(f.dataType, INTEGRAL + FLOATING)
          else "text" if isinstance(f.dataType, StringType) else "other") for f in fields],
        "column_name string, kind string")
    out = miss.join(nd, "column_name", "left").join(kinds, "column_name")
    ndc = F.coalesce("n_distinct", F.lit(0)).cast("bigint")
    reason = (F.when(F.col("pct_missing") > max_missing_pct, "missing")
              .when((F.col("kind") == "text") & (ndc > max_text_distinct), "high_cardinality")
              .when(F.col("kind") == "other", "not_numeric"))
    return (out.select("column_name", "pct_missing", ndc.alias("n_distinct"),
                       reason.isNull().alias("kept"), reason.alias("reason"), "ordinal")
            .orderBy("ordinal").drop("ordinal"))


def kept_features(df: DataFrame, target: str, max_missing_pct: float = 50.0, max_text_distinct: int = 50) -> list[str]:
    """Names of the columns that `prune_features` keeps, in table order, without counting every value.

    A text whose values fall into more than `max_text_distinct` hash cells surely has more values than that. Only texts
    with fewer cells, which have few values to shuffle, are counted exactly.
    """
    labelled = df.where(q(target).isNotNull())
    fields = [f for f in df.schema.fields if f.name != target and isinstance(f.dataType, INTEGRAL + FLOATING + (StringType,))]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]
    cells = [F.size(F.collect_set(F.when(q(n).isNotNull(), F.pmod(F.xxhash64(q(n)), F.lit(64 * max_text_distinct + 1)))))
             for n in text]
    counts = labelled.agg(F.count("*"), *[F.count_if(q(f.name).isNull()) for f in fields], *cells).first()
    n, missing, occupied = counts[0], counts[1:len(fields) + 1], dict(zip(text, counts[len(fields) + 1:]))
    kept = [f.name for f, m in zip(fields, missing) if 100.0 * m <= max_missing_pct * n]
    unsure = [name for name in kept if 0 < occupied.get(name, 0) <= max_text_distinct]
    if unsure:
        values = _long(labelled, unsure, "string").distinct().groupBy("column_name").count()
        occupied |= {row["column_name"]: row["count"] for row in values.collect()}
    return [name for name in kept if occupied.get(name, 0) <= max_text_distinct]


def text_with_missing(c: Column) -> Column:
    return F.coalesce(c, F.lit(MISSING_TEXT))


def label_encode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes per text column: distinct texts (null read as 'nan') in code-point order, 0-based."""
    long_df = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text_with_missing(q(c)).alias("value")) for c in columns])))
    freq = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    w = Window.partitionBy("column_name").orderBy("value")
    return freq.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "count")


def encode_target(df: DataFrame, target: str) -> DataFrame:
    """Class labels of a target sorted ascending (native order), 0-based index and count."""
    return (df.where(q(target).isNotNull()).groupBy(q(target).alias("class_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .select("class_value", (F.row_number().over(Window.orderBy("class_value")) - 1).cast("int")
                    .alias("class_index"), "count"))


def medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median per column, one row per column (columns without values are absent)."""
    long_df = _long(df, columns, "double")
    return wide_pivot(exact_quantiles(long_df, ["column_name"], [0.5], few_keys=True),
                      ["column_name"], [0.5], ["median"])


def modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null text per column, smallest on ties."""
    freq = _long(df, columns, "string").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    return freq.groupBy("column_name").agg(
        F.min_by("v", F.struct((-F.col("cnt")).alias("c"), F.col("v").alias("x"))).alias("mode"))


def _as_struct_scalar(long_stats: DataFrame, columns: list[str], value_col: str) -> Column:
    """One scalar subquery holding a struct of per-column statistics."""
    one = long_stats.agg(*[F.max(F.when(F.col("column_name") == c, F.col(value_col))).alias(f"c{i}")
                           for i, c in enumerate(columns)])
    return one.select(F.struct(*[F.col(f"c{i}") for i in range(len(columns))])).scalar()


def impute_median(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Numeric columns as double with nulls replaced by the column's exact median."""
    med = _as_struct_scalar(medians(df, columns), columns, "median")
    return df.select(*[q(k) for k in keep],
                     *[F.coalesce(q(c).cast("double"), med[f"c{i}"]).alias(c) for i, c in enumerate(columns)])


def impute_mode(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Text columns with nulls replaced by the column's most frequent value."""
    md = _as_struct_scalar(modes(df, columns), columns, "mode")
    return df.select(*[q(k) for k in keep],
                     *[F.coalesce(q(c), md[f"c{i}"]).alias(c) for i, c in enumerate(columns)])


def standard_scale(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(x - mean) / population std per column; constant columns become 0, nulls stay null."""
    stats = df.agg(*[F.struct(F.avg(q(c).cast("double")).alias("m"),
                              F.stddev_pop(q(c).cast("double")).alias("s")).alias(f"c{i}")
                     for i, c in enumerate(columns)])
    st = stats.select(F.struct(*[F.col(f"c{i}") for i in range(len(columns))])).scalar()
    out = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        m, s = st[f"c{i}"]["m"], st[f"c{i}"]["s"]
        out.append(F.when(x.isNull(), F.lit(None).cast("double"))
                   .when(s == 0, F.lit(0.0)).otherwise((x - m) / s).alias(c))
    return df.select(*[q(k) for k in keep], *out)


def hash_test_flag(id_col: Column, seed: int = 42, test_digits: str = "0123") -> Column:
    """True when the first hex digit of md5('<seed>:<id>') is one of `test_digits` (~25%)."""
    digit = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string"))), 1, 1)
    return digit.isin(*list(test_digits))


def train_test_split(df: DataFrame, target: str, id_col: str, keep: list[str], seed: int = 42,
                     min_rows: int = 10) -> DataFrame:
    """Labelled rows with is_test by the md5 rule; fails when fewer than `min_rows` are labelled."""
    labelled = df.where(q(target).isNotNull())
    n = labelled.agg(F.count(F.lit(1))).scalar()
    flag = F.when(n < min_rows, F.raise_error(F.lit(f"fewer than {min_rows} labelled rows to split")))
    return labelled.select(*[q(k) for k in keep],
                           F.coalesce(flag.cast("boolean"), hash_test_flag(q(id_col), seed)).alias("is_test"))


@dataclass
class FeaturePrep:
    """A fitted preparation: codes for text features, medians, means and deviations.

    Text features map each training text (null read as 'nan') to its position in
    code-point order and any other text to k, the number of training texts;
    numeric nulls take the training median; then every feature is standardised
    with the training mean and population deviation (0 when the deviation is 0).
    """
    features: list[str]
    kinds: dict[str, str]
    codes: dict[str, dict[str, int]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    target: str | None = None
    label_values: list | None = None

    def raw_columns(self, df: DataFrame, fill_text_mode: bool = False) -> list[Column]:
        """Encoded and imputed (but not yet scaled) feature columns."""
        cols = []
        for f in self.features:
            if self.kinds[f] == "text":
                codes = self.codes[f]
                c = q(f)
                if fill_text_mode and self.modes.get(f) is not None:
                    c = F.coalesce(c, F.lit(self.modes[f]))
                lookup = F.create_map(*[x for k, v in sorted(codes.items(), key=lambda kv: kv[1])
                                        for x in (F.lit(k), F.lit(float(v)))])
                cols.append(F.coalesce(lookup[text_with_missing(c)], F.lit(float(len(codes)))).alias(f))
            else:
                cols.append(F.coalesce(q(f).cast("double"), F.lit(self.medians.get(f))).alias(f))
        return cols

    def scaled_columns(self, df: DataFrame, fill_text_mode: bool = False) -> list[Column]:
        out = []
        for f, c in zip(self.features, self.raw_columns(df, fill_text_mode)):
            m, s = self.means.get(f), self.stds.get(f)
            if not s:
                out.append(F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias(f))
            else:
                out.append(((c - F.lit(m)) / F.lit(s)).alias(f))
        return out

    def features_array(self, df: DataFrame, fill_text_mode: bool = False) -> Column:
        return F.array(*[c.cast("double") for c in self.scaled_columns(df, fill_text_mode)])

    def transform(self, df: DataFrame, keep: list[str], fill_text_mode: bool = False) -> DataFrame:
        """`keep` columns plus `features`, an array of doubles in feature order."""
        return df.select(*[q(k) for k in keep], self.features_array(df, fill_text_mode).alias("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeaturePrep":
        return FeaturePrep(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeaturePrep":
        return FeaturePrep.from_json(spark.read.json(path).first()["spec"])


def fit_preparation(train: DataFrame, features: list[str], target: str | None = None) -> FeaturePrep:
    """Fit codes, medians and scaling statistics on training rows.

    Every statistic is aggregated on the executors; only per-column results come back.
    """
    kinds = {f: ("text" if isinstance(train.schema[f].dataType, StringType) else "numeric") for f in features}
    text = [f for f in features if kinds[f] == "text"]
    num = [f for f in features if kinds[f] == "numeric"]
    prep = FeaturePrep(features=features, kinds=kinds, target=target)
    if text:
        for r in label_encode(train, text).collect():
            prep.codes.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
        for r in modes(train, text).collect():
            prep.modes[r["column_name"]] = r["mode"]
        for f in text:
            prep.codes.setdefault(f, {})
    if num:
        for r in medians(train, num).collect():
            prep.medians[r["column_name"]] = r["median"]
    raw = train.select(*prep.raw_columns(train))
    stats = raw.agg(*[F.struct(F.avg(q(f)).alias("m"), F.stddev_pop(q(f)).alias("s")).alias(f"c{i}")
                      for i, f in enumerate(features)]).first()
    for i, f in enumerate(features):
        prep.means[f] = stats[f"c{i}"]["m"]
        prep.stds[f] = stats[f"c{i}"]["s"]
    return prep
