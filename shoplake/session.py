"""What jobs need from the Spark session: a shared folder, and this package on the executors."""

from __future__ import annotations

import importlib
import os
import tempfile
import threading
import uuid
import zipfile
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[tuple[str, str]] = set()
_LOCK = threading.Lock()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate tables.

    It is ``spark.checkpoint.dir``, or the context's checkpoint folder. A
    local session without either gets a fresh temporary folder; on a cluster
    that would be a different disk on every machine, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("no shared folder: start the session with spark.checkpoint.dir set to a folder "
                               "that the driver and all executors can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


class IntermediateTables:
    """The tables that :func:`materialize` stores while this block is open, in this thread.

    A job in several steps opens it to delete what it no longer needs; only
    tables made within the block are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def __enter__(self) -> IntermediateTables:
        self._outer = _INTERMEDIATE.set(self)
        return self

    def __exit__(self, *error) -> None:
        _INTERMEDIATE.reset(self._outer)

    def keep_newest(self) -> None:
        """Delete all of them but the one stored last."""
        for made in self.folders[:-1]:
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
        del self.folders[:-1]


_INTERMEDIATE: ContextVar[IntermediateTables | None] = ContextVar("intermediate_tables", default=None)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    It cuts the lineage like a checkpoint, survives lost executors, and later
    scans of it read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if intermediate := _INTERMEDIATE.get():
        intermediate.folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession, package: str = "shoplake") -> None:
    """Put ``package`` on every Python worker's path, once per Spark context.

    On a cluster it is normally installed on every node; when it is not, the
    executors fetch this copy from the driver (``addPyFile``).
    """
    key = (spark.sparkContext.applicationId, package)
    with _LOCK:
        if key in _SHIPPED:
            return
        root = os.path.dirname(importlib.import_module(package).__file__)
        base = os.path.dirname(root)
        archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for dirpath, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(dirpath, name)
                        z.write(full, os.path.relpath(full, base))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)
