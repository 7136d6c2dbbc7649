"""Views and parameterized SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def temp_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL in this session only."""
    df.createOrReplaceTempView(name)


def global_temp_view(df: DataFrame, name: str) -> None:
    """Share a DataFrame with every session of this application, as
    ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)


def permanent_view(spark: SparkSession, name: str, query: str) -> None:
    """Store a query over catalog tables as a view in the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def parameterized_sql(spark: SparkSession, query: str, args: Mapping[str, Any], **frames: DataFrame) -> DataFrame:
    """Run SQL with values bound as named parameters (``:name``), never pasted
    into the text; DataFrames are referenced as ``{name}``."""
    return spark.sql(query, args=dict(args), **frames)
