"""Folder layout of the tables built from one feed source, and the progress log.

Everything lives below one root folder::

    tables/<name>              processed and reporting tables (current state)
    snapshots/<dim>/file_date=  each drop's cleaned dimension snapshot
    batches/<table>/file_date=  each drop's cleaned fact batch and report batch
    quarantine/<feed>/file_date= rows set aside for null keys
    staging/<table>/file_date=  next state of touched partitions before it is swapped in
    progress                    one row per finished step, the basis for resuming

The progress log makes every step idempotent: a step whose record exists is
skipped, and a step that stopped half way is simply run again.
"""

from __future__ import annotations

import json
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.checks import changed_rows
from paddock.sinks.writers import path_exists, write_small_file
from paddock.sources.feeds import DEFAULT_RACES_PER_FOLDER

LOG_SCHEMA = (
    "file_date STRING, step STRING, table_name STRING, row_count BIGINT, quarantined BIGINT, "
    "batch_rows BIGINT, rows_before BIGINT, rows_new BIGINT, rows_gone BIGINT, finished_at TIMESTAMP"
)
LOG_COUNTS = ("row_count", "quarantined", "batch_rows", "rows_before", "rows_new", "rows_gone")

#: Columns that say where and when a row was loaded, not what it holds.
LOAD_COLUMNS = ("data_source", "file_date", "ingestion_date", "created_date", "updated_date")
#: The step that takes a drop back out of all tables.
WITHDRAWN = "withdrawn"
#: Steps under this name say which driver was erased, and is kept out of later loads.
ERASED = "erased:"

#: Log entries under this name cancel the earlier ones of a drop.
REOPENED = "reopened:"


def _steps_of(done: dict[tuple[str, str], dict], file_date: str, steps: str) -> list[tuple[str, str]]:
    return [(d, s) for d, s in list(done) if d == file_date and s.startswith(steps) and not s.startswith(REOPENED)]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, data_source: str = "feed",
                 races_per_folder: int = DEFAULT_RACES_PER_FOLDER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_source = data_source
        self.races_per_folder = races_per_folder
        #: Whether applying a drop also counts what it changes in each table.
        self.track_changes = False
        self._done: dict[tuple[str, str], dict] | None = None
        self._log_lock = threading.Lock()

    # ----------------------------------------------------------------- layout
    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def snapshot_path(self, name: str) -> str:
        return f"{self.root}/snapshots/{name}"

    def batch_path(self, name: str) -> str:
        return f"{self.root}/batches/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def staging_path(self, name: str, file_date: str) -> str:
        return f"{self.root}/staging/{name}/file_date={file_date}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/progress"

    # --------------------------------------------------------------- table io
    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def read(self, path: str, schema: str) -> DataFrame:
        """Read a stored table with its declared schema; an absent table reads
        as empty.  Columns come back in schema order."""
        st = StructType.fromDDL(schema)
        if not self.exists(path):
            return self.spark.createDataFrame([], st)
        return self.spark.read.schema(st).parquet(path).select(*st.fieldNames())

    def read_drop(self, path: str, schema: str, file_date: str) -> DataFrame:
        """One drop's partition of a table laid out by ``file_date``."""
        return self.read(path, schema).filter(F.col("file_date") == F.lit(file_date))

    # ------------------------------------------------------------ progress log
    def _load_log(self) -> dict[tuple[str, str], dict]:
        with self._log_lock:
            return self._load_log_unlocked()

    def _load_log_unlocked(self) -> dict[tuple[str, str], dict]:
        if self._done is None:
            done: dict[tuple[str, str], dict] = {}
            if self.exists(self.log_path):
                # One record per finished step: bounded by drops x steps.
                for r in self.log().collect():
                    done[(r["file_date"], r["step"])] = r.asDict()
            for (d, step), r in [x for x in done.items() if x[0][1].startswith(REOPENED)]:
                for key in _steps_of(done, d, step.removeprefix(REOPENED)):
                    if done[key]["finished_at"] <= r["finished_at"]:
                        del done[key]
            self._done = done
        return self._done

    def is_done(self, file_date: str, step: str) -> bool:
        return (file_date, step) in self._load_log()

    def record(self, file_date: str, step: str, table_name: str | None = None, **counts: int | None) -> None:
        """Durably note a finished step; ``counts`` are columns of the log."""
        self.record_all([{"file_date": file_date, "step": step, "table_name": table_name, **counts}])

    def note_changes(self, file_date: str, table: str, stored: DataFrame | None, before: DataFrame | None, after: DataFrame) -> None:
        """Count, once, what a drop is about to change in ``table``: ``before``
        are the stored rows that ``after`` will replace, null if there are none."""
        step = f"changes:{table}"
        if not self.track_changes or self.is_done(file_date, step):
            return
        new, gone = changed_rows(after.limit(0) if before is None else before, after, LOAD_COLUMNS)
        self.record(file_date, step, table, rows_before=stored.count() if stored is not None else 0, rows_new=new, rows_gone=gone)

    def loaded(self, step: str) -> list[str]:
        """Drops for which a step is finished, in date order."""
        return sorted(d for d, s in list(self._load_log()) if s == step)

    def withdrawn(self) -> list[str]:
        """Drops that were taken back."""
        return [d for d, s in list(self._load_log()) if s == WITHDRAWN]

    def without_erased(self, raw: DataFrame) -> DataFrame:
        """A feed's rows but for those of erased drivers."""
        erased = [int(s.removeprefix(ERASED)) for _, s in list(self._load_log()) if s.startswith(ERASED)]
        if not erased or "driverId" not in raw.columns:
            return raw
        return raw.filter(F.col("driverId").isNull() | ~F.col("driverId").isin(erased))

    def reopen(self, file_dates: list[str], steps: str) -> None:
        """Durably forget what was finished of some drops, in the steps whose
        names start with ``steps``, so that they are applied again."""
        self.record_all([{"file_date": d, "step": REOPENED + steps} for d in file_dates], f"{REOPENED}{steps}{uuid.uuid4().hex}")
        with self._log_lock:
            for d in file_dates:
                for key in _steps_of(self._done, d, steps):
                    del self._done[key]

    def has_started(self, file_date: str, steps: str) -> bool:
        return bool(_steps_of(self._load_log(), file_date, steps))

    def was_reopened(self, file_date: str, step: str) -> bool:
        return any(d == file_date and s.startswith(REOPENED) and step.startswith(s.removeprefix(REOPENED)) for d, s in list(self._load_log()))

    def record_all(self, steps: list[dict], name: str | None = None) -> None:
        """Durably note finished steps, all of them or none: one small JSON
        file, written in one call to the file system, so recording costs no
        Spark job."""
        finished = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        rows = [dict.fromkeys(("table_name", *LOG_COUNTS)) | s | {"finished_at": finished} for s in steps]
        name = f"{rows[-1]['file_date']}__{name or rows[-1]['step']}.json".replace(":", "-")
        done = self._load_log()
        write_small_file(self.spark, f"{self.log_path}/{name}", "".join(json.dumps(r) + "\n" for r in rows))
        with self._log_lock:
            done.update({(r["file_date"], r["step"]): r for r in rows})

    def log(self) -> DataFrame:
        """The progress log as a table."""
        if not self.exists(self.log_path):
            return self.spark.createDataFrame([], StructType.fromDDL(LOG_SCHEMA))
        return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
