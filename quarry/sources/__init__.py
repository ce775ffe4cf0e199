"""Readers: Parquet tables, CSV text held in a column, and spreadsheet workbooks."""

from quarry.sources.tables import normalise_nan, read_table

__all__ = ["normalise_nan", "read_table"]
