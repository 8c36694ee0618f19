"""Union multiple DataFrames, with a label column identifying each row's source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql_text import literal


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by column name, with each one's key in ``label_col``. Missing columns are null."""
    labelled = (
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
