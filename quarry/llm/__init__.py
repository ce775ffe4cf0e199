"""Operators that prepare large text collections for training language models.

Every operator takes DataFrames with a configurable id and text column, handles null and empty texts,
and can be used without the rest of the package's tables. Functions named `*_report` or after their
result apply an operator to the `documents` or `pages` table of a folder.
"""
