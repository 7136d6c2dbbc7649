"""Versioned tables kept as an append-only change table.

Every commit appends the rows it changed - inserted, updated (new values) or
deleted (last values) - tagged with ``version``, ``operation`` and
``changed_at``, plus one small commit record with the counts.  Reading the
table as of a version or a time is then an ordinary query: the latest change
per key up to that version, deletions dropped.  The changes of a commit come
from a full outer join of the old and new state on the key, comparing
payloads null-safely, so a commit that changes nothing leaves no change rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators import changes as ch
from paddock.sinks.writers import overwrite_partitions, path_exists, write_small_file

META = ["version", "operation", "changed_at"]
COMMIT_SCHEMA = (
    "version INT, changed_at TIMESTAMP, operation STRING, inserted BIGINT, updated BIGINT, deleted BIGINT"
)


def _iso(ts: datetime) -> str:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def with_change_columns(df: DataFrame, version: int, operation: str | Column, changed_at: datetime) -> DataFrame:
    op = F.lit(operation) if isinstance(operation, str) else operation
    return df.withColumns(
        {
            "version": F.lit(version).cast("int"),
            "operation": op,
            "changed_at": F.lit(_iso(changed_at)).cast("timestamp"),
        }
    )


def as_of_version(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The table as it stood right after ``version``: per key the latest change
    at or before it, unless that change is a deletion.  A ``max_by``
    aggregate per key, combined map-side, so a key changed in every version
    costs no more than any other."""
    payload = [c for c in changes.columns if c not in META]
    others = [c for c in payload if c not in keys]
    latest = (
        changes.filter(F.col("version") <= version)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*others, "operation"), F.col("version")).alias("__row"))
        .select(*keys, "__row.*")
    )
    return latest.filter(F.col("operation") != "delete").select(*payload)


def diff_states(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new`` (keys unique and non-null):
    payload plus ``operation``; deletions carry the old values."""
    payload = [c for c in new.columns]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in payload]).withColumn("o__", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in payload]).withColumn("n__", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"o_{k}") == F.col(f"n_{k}")
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    in_o, in_n = F.col("o__").isNotNull(), F.col("n__").isNotNull()
    same = None
    for c in payload:
        e = F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        same = e if same is None else same & e
    op = (
        F.when(in_o & ~in_n, F.lit("delete"))
        .when(~in_o & in_n, F.lit("insert"))
        .when(~same, F.lit("update"))
    )
    return (
        j.withColumn("operation", op)
        .filter(F.col("operation").isNotNull())
        .select(
            *[F.when(in_n, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in payload],
            "operation",
        )
    )


class VersionedTable:
    """A table with its full change history below ``root``::

        changes/version=<n>/   rows changed by commit n
        commits/<n>.json       version, time, operation and change counts
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    # ----------------------------------------------------------- reading
    def commits(self) -> DataFrame:
        """One row per version: version, changed_at, operation and counts."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], StructType.fromDDL(COMMIT_SCHEMA))
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)

    def latest_version(self) -> int | None:
        v = self.commits().agg(F.max("version")).first()[0]
        return None if v is None else int(v)

    def changes(self) -> DataFrame:
        meta = "version INT, operation STRING, changed_at TIMESTAMP"
        fields = list(self.schema.fields) + list(StructType.fromDDL(meta).fields)
        st = StructType(fields)
        if not path_exists(self.spark, self.changes_path):
            return self.spark.createDataFrame([], st)
        return self.spark.read.schema(st).parquet(self.changes_path).select(*st.fieldNames())

    def as_of_version(self, version: int) -> DataFrame:
        latest = self.latest_version()
        if latest is None or version < 0 or version > latest:
            raise ValueError(f"version {version} does not exist (latest is {latest})")
        return as_of_version(self.changes(), self.keys, version)

    def version_at(self, ts: datetime) -> int:
        """The latest version committed at or before ``ts``."""
        row = (
            self.commits()
            .filter(F.col("changed_at") <= F.lit(_iso(ts)).cast("timestamp"))
            .agg(F.max("version"))
            .first()
        )
        if row[0] is None:
            raise ValueError(f"no version exists at or before {ts}")
        return int(row[0])

    def as_of_timestamp(self, ts: datetime) -> DataFrame:
        return self.as_of_version(self.version_at(ts))

    def current(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return as_of_version(self.changes(), self.keys, latest)

    # ----------------------------------------------------------- writing
    def _commit(self, version: int, operation: str, changed_at: datetime, change_rows: DataFrame) -> int:
        rows = with_change_columns(change_rows, version, F.col("operation"), changed_at)
        overwrite_partitions(rows, self.changes_path, "version")
        counts = {}
        if path_exists(self.spark, self.changes_path):
            counts = {
                r["operation"]: r["n"]
                for r in self.changes()
                .filter(F.col("version") == version)
                .groupBy("operation")
                .agg(F.count(F.lit(1)).alias("n"))
                .collect()
            }
        record = {
            "version": version,
            "changed_at": _iso(changed_at),
            "operation": operation,
            "inserted": counts.get("insert", 0),
            "updated": counts.get("update", 0),
            "deleted": counts.get("delete", 0),
        }
        write_small_file(self.spark, f"{self.commits_path}/{version:010d}.json", json.dumps(record) + "\n")
        return version

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def create(self, changed_at: datetime) -> int:
        """Version 0 of a new, empty table."""
        empty = self.spark.createDataFrame([], self.schema).withColumn("operation", F.lit("insert"))
        return self._commit(self._next_version(), "create", changed_at, empty)

    def commit_state(self, new_state: DataFrame, operation: str, changed_at: datetime) -> int:
        """Record ``new_state`` as the next version."""
        cols = self.schema.fieldNames()
        diff = diff_states(self.current().select(*cols), new_state.select(*cols), self.keys)
        return self._commit(self._next_version(), operation, changed_at, diff)

    def merge(
        self,
        source: DataFrame,
        update: Mapping[str, Column],
        insert: Mapping[str, Column],
        changed_at: datetime,
    ) -> int:
        nxt = ch.upsert_columns(self.current(), source, self.keys, update, insert)
        return self.commit_state(nxt, "merge", changed_at)

    def delete_where(self, cond, changed_at: datetime) -> int:
        return self.commit_state(ch.delete_where(self.current(), cond), "delete", changed_at)

    def restore_missing(self, from_version: int, changed_at: datetime) -> int:
        """Insert-only merge of rows present at ``from_version`` and absent now."""
        nxt = ch.restore_missing(self.current(), self.as_of_version(from_version), self.keys)
        return self.commit_state(nxt, "merge", changed_at)

    def seed(self, existing: DataFrame, changed_at: datetime) -> DataFrame:
        """Start tracking an existing table: its rows become version 0 inserts.
        Returns the change rows written."""
        rows = with_change_columns(existing.select(*self.schema.fieldNames()), 0, "insert", changed_at)
        overwrite_partitions(rows, self.changes_path, "version")
        n = self.changes().filter(F.col("version") == 0).count()
        record = {"version": 0, "changed_at": _iso(changed_at), "operation": "seed",
                  "inserted": n, "updated": 0, "deleted": 0}
        write_small_file(self.spark, f"{self.commits_path}/{0:010d}.json", json.dumps(record) + "\n")
        return self.changes()


def change_history(table: VersionedTable) -> DataFrame:
    return table.commits().select("version", "changed_at", "operation", "inserted", "updated", "deleted")


def now_utc() -> datetime:
    return datetime.now(timezone.utc)
