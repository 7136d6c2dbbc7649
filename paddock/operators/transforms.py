"""Shaping steps shared by the loading and reporting jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_lineage(df: DataFrame, data_source: str, file_date: str | None, now: Column | None = None) -> DataFrame:
    """Tag rows with the source label, the drop date and the load time.  With
    ``file_date=None`` the rows keep the drop date they carry."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source),
            "file_date": F.lit(file_date) if file_date is not None else F.col("file_date"),
            "ingestion_date": now if now is not None else F.current_timestamp(),
        }
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def flatten_struct(df: DataFrame, struct_col: str, prefix: str = "") -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    fields = df.schema[struct_col].dataType.fieldNames()
    others = [F.col(c) for c in df.columns if c != struct_col]
    return df.select(*others, *[F.col(f"{struct_col}.{f}").alias(prefix + f) for f in fields])


def partition_column_last(df: DataFrame, col: str) -> DataFrame:
    """Move one column to the end, as positional inserts into a partitioned table expect."""
    return df.select(*[c for c in df.columns if c != col], col)


# How one ordering column ranks rows: ascending, with nulls first or last.
ASC_NULLS_FIRST = "asc_nulls_first"
ASC_NULLS_LAST = "asc_nulls_last"
DESC_NULLS_LAST = "desc_nulls_last"


def _sort_part(col: str, mode: str) -> list[Column]:
    """Struct fields that make ``min`` pick the first row under ``mode``."""
    c = F.col(col)
    if mode == ASC_NULLS_FIRST:
        return [c.isNotNull(), c]
    if mode == ASC_NULLS_LAST:
        return [c.isNull(), c]
    if mode == DESC_NULLS_LAST:
        return [c.isNull(), -c]
    raise ValueError(f"unknown order {mode!r}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep one row per key: the first under ``order``, a list of
    ``(column, mode)`` pairs (modes above; descending for numbers only).
    Rows with a null key part form their own groups like any other value.

    Implemented as a ``min_by`` aggregate over an ordering struct, which
    combines map-side: a key holding a third of all rows is reduced in every
    task before the shuffle instead of being sorted in a single task."""
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[p for col, mode in order for p in _sort_part(col, mode)])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("__row"))
    return picked.select(*[F.col(k) for k in keys], "__row.*").select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Deterministic one-row-per-key.  Without an order, every column breaks ties."""
    if order is None:
        order = [(c, ASC_NULLS_FIRST) for c in df.columns if c not in keys]
    return first_per_key(df, keys, order)


def filter_batch(df: DataFrame, file_date: str) -> DataFrame:
    """Rows last written by one drop."""
    return df.filter(F.col("file_date") == F.lit(file_date))


def affected_partitions(df: DataFrame, batch: DataFrame, col: str) -> DataFrame:
    """Every row of ``df`` whose ``col`` value occurs in ``batch``.

    A left semi join on the distinct values, never collected; when ``df`` is
    laid out by ``col`` and the value side is small enough to broadcast,
    dynamic partition pruning limits the scan to the touched folders.  For
    merges into a laid-out table use ``touched_partition_values`` and
    ``rows_in_partitions``, which prune whatever the batch size."""
    return df.join(batch.select(col).distinct(), col, "left_semi")


def touched_partition_values(batch: DataFrame, col: str) -> list:
    """Distinct values of a layout column in a batch.

    The list is bounded by the number of folders of the table the batch is
    merged into (a few per drop), so it is layout metadata, not data; it lets
    the read of the target prune folders statically whatever the batch size."""
    return [r[0] for r in batch.select(col).distinct().collect()]


def rows_in_partitions(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows of the folders ``col = value``; the filter prunes folders at planning time."""
    if not values:
        return df.limit(0)
    return df.filter(F.col(col).isin(values))


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast (and order) columns to a target schema, as a merge into a typed table implies."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, kept distributed."""
    return df.select(col).distinct()
