"""Writers for stored tables.

Path writes keep files without a catalog entry; catalog writes register a
managed or external table.  Partition replacement uses the per-write
``partitionOverwriteMode`` option, so the session setting is never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def clustered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group rows by the layout columns before a partitioned write, so a folder
    gets a few files rather than one per input task.  The rebalance hint lets
    adaptive execution split a hot value over several tasks (and merge tiny
    ones), so one large partition never lands on a single writer."""
    return df.hint("rebalance", *cols)


def write_overwrite(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace a managed catalog table."""
    df.write.mode("overwrite").format(fmt).saveAsTable(table)


def write_partitioned(df: DataFrame, path: str, col: str | Sequence[str], mode: str = "overwrite", regroup: bool = True) -> None:
    """Replace a path table laid out by one or more columns (one folder per value).
    ``regroup=False`` writes rows where they lie, for rows that are dealt well already."""
    cols = [col] if isinstance(col, str) else list(col)
    (clustered(df, cols) if regroup else df).write.mode(mode).partitionBy(*cols).parquet(path)


def write_path(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write files with no catalog entry.  ``mode="error"`` refuses a folder
    that already holds data and leaves it unchanged."""
    df.write.mode(mode).parquet(path)


def write_external_table(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Write to a chosen folder and register it as an external table; dropping
    the table later keeps the files."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(table)


def register_external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Register files already at ``path`` as a catalog table, without copying.
    The folders of a partitioned table are registered as its partitions."""
    spark.catalog.createTable(table, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


def create_table_as_select(spark: SparkSession, table: str, query: DataFrame, fmt: str = "parquet") -> bool:
    """Store ``query`` as a new table only if ``table`` is absent; returns
    whether it was created.  An existing table is left untouched."""
    if spark.catalog.tableExists(table):
        return False
    query.write.mode("ignore").format(fmt).saveAsTable(table)
    return True


def insert_select(df: DataFrame, table: str) -> None:
    """Append rows by column position into a declared table.  A column-count
    mismatch is an analysis error, raised before anything is written."""
    df.write.insertInto(table, overwrite=False)


def overwrite_partitions(df: DataFrame, path: str, col: str | Sequence[str], regroup: bool = True) -> None:
    """Replace only the partitions present in ``df``; others keep their files.
    Creates the table on first use.  ``regroup`` is that of ``write_partitioned``."""
    cols = [col] if isinstance(col, str) else list(col)
    (
        (clustered(df, cols) if regroup else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def drop_partitions_and_append(spark: SparkSession, df: DataFrame, table: str, col: str) -> None:
    """Replace the partitions present in ``df`` of a catalog table by dropping
    them (``ALTER TABLE ... DROP IF EXISTS PARTITION``) and appending the new
    rows by position; the same end state as ``overwrite_catalog_partitions``
    for a managed table.  The incoming values are bounded by the table's
    partition count."""
    for (value,) in df.select(col).distinct().collect():
        quoted = str(value).replace("\\", "\\\\").replace("'", "\\'")
        literal = "NULL" if value is None else f"'{quoted}'" if isinstance(value, str) else quoted
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({col} = {literal})")
    df.write.insertInto(table, overwrite=False)


def overwrite_catalog_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` of a catalog table.

    ``insertInto`` ignores the per-write option, so the session mode is set
    for the one statement and then restored to what it was."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def newest_change(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number of files, latest time of change) of a file or a folder and what
    lies directly in it; (0, 0) if there is nothing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0, 0
    found = [fs.getFileStatus(hpath), *fs.listStatus(hpath)]
    return len(found), max(f.getModificationTime() for f in found)


def list_partition_values(spark: SparkSession, path: str, col: str) -> list[str]:
    """Values of a partition column present as ``col=value`` folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(col + "="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one file-system call (overwriting it).
    Meant for bookkeeping records, not data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
