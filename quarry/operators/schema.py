"""Column roles: which columns are numeric, categorical or other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType, StructType)

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FLOATING = (FloatType, DoubleType)
NUMERIC = INTEGRAL + FLOATING + (DecimalType,)


def role_of(dt: DataType) -> str:
    """'numeric' for integer, floating and decimal types, 'categorical' for strings, else 'other'."""
    if isinstance(dt, NUMERIC):
        return "numeric"
    if isinstance(dt, StringType):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame, include_decimal: bool = True) -> list[str]:
    kinds = NUMERIC if include_decimal else INTEGRAL + FLOATING
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def int_float_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in table order."""
    return numeric_columns(df, include_decimal=False)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_roles(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: (table_name,) column_name, ordinal, dtype, role.

    Built from the schema alone, so it reads no data.
    """
    rows = [(table_name, f.name, i, f.dataType.simpleString(), role_of(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, column_name string, ordinal int, dtype string, role string"
    out = df.sparkSession.createDataFrame(rows, schema)
    return out if table_name is not None else out.drop("table_name")


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    rows = [(f.name, i, f.dataType.simpleString(), role_of(f.dataType))
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column_name string, ordinal int, dtype string, role string")
