"""Readers for raw deliveries and stored tables.

Two delivery layouts are supported behind one interface:

* ``ParquetFeeds`` - one columnar table per feed holding every drop, with a
  ``file_date`` column naming the drop.  Reading one drop is a pushed-down
  filter on that column.
* ``LandingFeeds`` - one folder per drop (``<root>/<file_date>/``) holding
  each feed in its delivery format: CSV with a header, a folder of headerless
  CSV parts, JSON lines, or multi-line JSON documents.

Both always read with the feed's declared schema, never by inference, so a
value of the wrong type becomes null while the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sinks.writers import path_exists
from paddock.sources.feeds import DROP_COLUMN, FEEDS, FeedSpec, raw_columns


class ParquetFeeds:
    """Feeds stored as ``<root>/<feed>.parquet`` with a ``file_date`` column."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def read_all(self, spark: SparkSession, spec: FeedSpec) -> DataFrame:
        """Every drop of a feed, typed by the declared schema."""
        schema = f"{spec.schema}, {DROP_COLUMN} STRING"
        return spark.read.schema(schema).parquet(self.path(spec.name))

    def read(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        """One drop of a feed; the drop filter reaches the Parquet scan."""
        return self.read_all(spark, spec).filter(F.col(DROP_COLUMN) == F.lit(file_date))

    def drops(self, spark: SparkSession) -> list[str]:
        """The delivery calendar: every drop date found in any feed present, ascending."""
        dates = None
        for spec in FEEDS.values():
            if not path_exists(spark, self.path(spec.name)):
                continue
            d = self.read_all(spark, spec).select(DROP_COLUMN)
            dates = d if dates is None else dates.unionByName(d)
        # The calendar has one entry per delivery, so it is small by nature.
        rows = dates.distinct().orderBy(DROP_COLUMN).collect()
        return [r[0] for r in rows if r[0] is not None]


class LandingFeeds:
    """Feeds delivered as files in ``<root>/<file_date>/`` in their native formats."""

    def __init__(self, root: str, drop_dates: list[str] | None = None):
        self.root = root.rstrip("/")
        self._drops = sorted(drop_dates) if drop_dates else None

    def path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEEDS[feed].landing}"

    def read(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        df = read_landing(spark, spec, self.path(spec.name, file_date))
        return df.withColumn(DROP_COLUMN, F.lit(file_date))

    def drops(self, spark: SparkSession) -> list[str]:
        if self._drops is None:
            raise ValueError("LandingFeeds needs the list of drop dates to load")
        return list(self._drops)


def read_landing(spark: SparkSession, spec: FeedSpec, path: str) -> DataFrame:
    """Read one delivered feed file or folder with its declared schema."""
    fmt = spec.landing_format
    if fmt == "csv_header":
        df = scan_csv_schema(spark, path, spec.schema)
    elif fmt == "csv_folder":
        df = scan_csv_folder(spark, path, spec.schema)
    elif fmt == "json_lines":
        df = scan_json_lines(spark, path, spec.schema)
    elif fmt in ("json_multiline", "json_multiline_folder"):
        df = scan_json_multiline(spark, path, spec.schema)
    else:
        raise ValueError(f"unknown landing format {fmt!r}")
    return df.select(*raw_columns(spec))


def scan_csv_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV with a header line; columns bind to the declared schema by position."""
    return spark.read.schema(schema).option("header", True).csv(path)


def scan_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder of headerless CSV parts read as one table."""
    return spark.read.schema(schema).option("header", False).csv(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no schema and no header handling: text columns ``_c0`` ... and
    the header line read as an ordinary data row."""
    return spark.read.csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One JSON object per line; fields bind to the declared schema by name."""
    return spark.read.schema(schema).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON documents that span lines (a file or a folder of them).  Each file
    is parsed whole, so files are the unit of parallelism."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with inferred types: integers become 64-bit, dates stay text
    and columns come back sorted by name."""
    return spark.read.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet folder, discovering partition columns from its layout."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """The current state of a stored table, by catalog name or by path."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)
