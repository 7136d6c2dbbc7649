"""Raw files made queryable in place as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def external_files_table(
    spark: SparkSession, table: str, path: str, fmt: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Register a file or folder of ``fmt`` (csv, json, parquet) as an external
    table with a declared schema, without copying; dropping the table keeps
    the files.  Options pass through to the reader (``header``, ``multiLine``)."""
    kwargs = {"path": path, "source": fmt}
    if schema:
        kwargs["schema"] = StructType.fromDDL(schema)
    spark.catalog.createTable(table, **kwargs, **{k: str(v) for k, v in options.items()})
    return spark.table(table)


def external_csv_table(spark: SparkSession, table: str, path: str, schema: str, header: bool = True) -> DataFrame:
    return external_files_table(spark, table, path, "csv", schema, header=str(header).lower())


def external_json_table(spark: SparkSession, table: str, path: str, schema: str, multiline: bool = False) -> DataFrame:
    return external_files_table(spark, table, path, "json", schema, multiLine=str(multiline).lower())
