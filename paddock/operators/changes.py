"""Row-level changes expressed as DataFrame transformations.

Each function computes the next state of a table from its current state and
a batch of changes; writing that state back is the caller's business (see
``paddock.sinks.writers``).  All of them are distributed joins and
projections: nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConflictingKeysError(ValueError):
    """A batch holds two different rows for one key, so an upsert would be ambiguous."""


def _as_column(cond: str | Column) -> Column:
    return F.expr(cond) if isinstance(cond, str) else cond


def conflicting_keys(batch: DataFrame, keys: Sequence[str], rows_distinct: bool = False) -> DataFrame:
    """Non-null keys that occur on more than one distinct row of ``batch``."""
    nonnull = batch
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    if not rows_distinct:
        nonnull = nonnull.distinct()
    return (
        nonnull.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


CONFLICT = "__conflict"


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse exact repeats and flag keys that hold different rows.

    Per key, the smallest and largest row (as structs) are equal exactly when
    every row of the key is the same, so one aggregate - combined map-side,
    one shuffle - both removes repeats and finds conflicts.  The result has
    one row per key plus a boolean ``__conflict`` column."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*others)
    agg = df.groupBy(*keys).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    flagged = agg.select(*keys, "__lo.*", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias(CONFLICT))
    return flagged.select(*df.columns, CONFLICT)


def assert_unique_keys(batch: DataFrame, keys: Sequence[str], what: str = "batch", rows_distinct: bool = False) -> None:
    """Raise ``ConflictingKeysError`` when a non-null key has two different rows.

    One aggregate over the batch; only a single offending key comes back."""
    bad = conflicting_keys(batch, keys, rows_distinct).limit(1).collect()
    if bad:
        sample = {k: bad[0][k] for k in keys}
        raise ConflictingKeysError(f"{what}: key {sample} has several different rows")


def upsert_all(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge where matched rows take every source column, new keys are inserted
    and other target rows stay.  With no target the source is the table.

    Null keys never match, so a source row with a null key is always inserted.
    The caller guarantees unique non-null source keys (``assert_unique_keys``)."""
    if target is None:
        return source
    src = source.select(*target.columns)
    keep = target.join(src.select(*keys), list(keys), "left_anti")
    return keep.unionByName(src)


def upsert_columns(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    delete_when: Column | None = None,
) -> DataFrame:
    """Column-level merge.

    * matched and not deleted: columns in ``update`` take their expression,
      all others keep the target value;
    * matched and ``delete_when`` true: the target row goes;
    * source-only and not deleted: a new row from ``insert``; columns missing
      from ``insert`` are null;
    * target-only: unchanged.

    Expressions refer to source columns as ``src.<name>`` and target columns
    as ``tgt.<name>``.  The result has the target's columns (or the ``insert``
    columns when there is no target yet)."""
    drop = F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    src = source.alias("src")
    if target is None:
        return src.filter(~drop).select(*[e.alias(c) for c, e in insert.items()])
    columns = list(target.columns)
    tgt = target.alias("tgt")
    cond = None
    for k in keys:
        c = F.col(f"src.{k}") == F.col(f"tgt.{k}")
        cond = c if cond is None else cond & c
    joined = tgt.withColumn("__in_tgt", F.lit(True)).alias("tgt").join(
        src.withColumn("__in_src", F.lit(True)).alias("src"), cond, "full_outer"
    )
    in_tgt = F.col("tgt.__in_tgt").isNotNull()
    in_src = F.col("src.__in_src").isNotNull()
    out = []
    for c in columns:
        tgt_value = F.col(f"tgt.{c}")
        upd = update.get(c, tgt_value)
        ins = insert.get(c, F.lit(None))
        out.append(
            F.when(in_tgt & in_src, upd).when(in_tgt, tgt_value).otherwise(ins).alias(c)
        )
    keep = (in_tgt & ~in_src) | (in_src & ~drop)
    result = joined.filter(keep).select(*out)
    return result.select(*[F.col(c).cast(target.schema[c].dataType) for c in columns])


def update_where(df: DataFrame, cond: str | Column, assignments: Mapping[str, str | Column]) -> DataFrame:
    """Rewrite columns where ``cond`` is true; a null condition changes nothing."""
    c = F.coalesce(_as_column(cond), F.lit(False))
    sets = {name: _as_column(expr) for name, expr in assignments.items()}
    return df.select(
        *[
            F.when(c, sets[col]).otherwise(F.col(col)).cast(df.schema[col].dataType).alias(col)
            if col in sets
            else F.col(col)
            for col in df.columns
        ]
    )


def delete_where(df: DataFrame, cond: str | Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(_as_column(cond), F.lit(False)))


def restore_missing(target: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: rows of an earlier state whose key is absent now."""
    back = earlier.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(back)


def latest_delivery(batches: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """The state that upserting ``batches`` in ``order_col`` order leaves: per
    key, every row of the latest batch that delivered it.  Rows without a whole
    key are left out.  All rows of a key, few by nature, meet in one shuffle;
    none at all if the rows are dealt by some of the keys already."""
    whole = batches.dropna(subset=[*keys, order_col])
    latest = whole.withColumn("__latest", F.max(order_col).over(Window.partitionBy(*keys)))
    return latest.filter(F.col(order_col) == F.col("__latest")).drop("__latest")
