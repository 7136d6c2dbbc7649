"""Data checks run after loads and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_row_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def changed_rows(before: DataFrame, after: DataFrame, ignoring: Sequence[str] = ()) -> tuple[int, int]:
    """(rows of ``after`` without an equal row before, rows of ``before`` without
    an equal row after).  Equal copies pair off one to one, null equals null, and
    fractions that differ beyond the sixth decimal only are equal."""
    fractions = {c for c, kind in before.dtypes if kind in ("double", "float")}
    shown = [F.round(c, 6).alias(c) if c in fractions else F.col(c) for c in before.columns if c not in ignoring]
    both = before.select(*shown, F.lit(-1).alias("__more")).union(after.select(*before.columns).select(*shown, F.lit(1)))
    differences = both.groupBy(*[c for c in both.columns if c != "__more"]).agg(F.sum("__more").alias("more"))
    new, gone = differences.agg(F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))).first()
    return int(new or 0), int(gone or 0)


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: rows in a merge's source batch and in its target table.  Two
    global counts side by side (each side is a single aggregated row)."""
    s = source.agg(F.count(F.lit(1)).alias("batch_rows"))
    t = target.agg(F.count(F.lit(1)).alias("table_rows"))
    return s.crossJoin(t)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(col).alias(f"distinct_{col}"))


def global_totals(df: DataFrame, cond, sum_col: str, distinct_col: str) -> DataFrame:
    """Sum and distinct count of a filtered table, in one row."""
    return df.filter(cond).agg(
        F.sum(sum_col).alias(f"total_{sum_col}"), F.count_distinct(distinct_col).alias(f"distinct_{distinct_col}")
    )


def group_totals(df: DataFrame, keys: Sequence[str], sum_col: str, distinct_col: str) -> DataFrame:
    """Sum and distinct count per group."""
    return df.groupBy(*keys).agg(
        F.sum(sum_col).alias(f"total_{sum_col}"), F.count_distinct(distinct_col).alias(f"distinct_{distinct_col}")
    )
