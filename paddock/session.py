"""Where jobs keep the tables they build.

Jobs write their tables below one shared root.  On a cluster that root is the
folder named by ``spark.checkpoint.dir``, which every executor can reach.  In
local mode, when no such folder is configured, a fresh folder is made and
registered as the session's checkpoint folder, so single-machine runs and
tests work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes."""
    with _LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(root)
        return root


def digest(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:12]


def lasting_root(spark: SparkSession) -> str | None:
    """The folder whose tables outlive the application: that of the setting
    ``spark.paddock.tables.dir``, if there is one."""
    root = spark.conf.get("spark.paddock.tables.dir", None)
    return root.rstrip("/") if root else None


def application_root(spark: SparkSession) -> str:
    """A folder private to this Spark application below the shared root."""
    return f"{shared_root(spark)}/paddock/{spark.sparkContext.applicationId}"
