"""The warehouse: staging tables in, stored layers out.

A :class:`Warehouse` binds a Spark session to a staging location (one Parquet
dataset per staging table, ``<staging_dir>/<table>.parquet``), a storage root
for the layers it builds, and the load time ``as_of`` that replaces every use
of the wall clock.

Each built layer (dimensions, facts, marts) is written once with Spark's own
writer and read back, so later jobs start from stored columns instead of
re-running the lineage, and a lost executor only costs the stage that was
running. The storage root defaults to a fresh folder under the cluster's
shared ``spark.checkpoint.dir``; a root that is given keeps its tables from
run to run.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.cleanse import CALENDAR_END, CALENDAR_START
from shoplake.session import shared_work_dir

DEFAULT_AS_OF = "2023-10-01 00:00:00"
RUN_RECORD = "published_run"
PART = "stored_part"  # names the folders of a table that is stored in parts
WHOLE = ""  # the part name of a table that is not stored in parts

ORDER_TABLES = ("order_headers", "order_lines", "order_assignments", "delivery_delays", "campaign_transactions")
STAGING_TABLES = (
    *ORDER_TABLES,
    "campaign_master",
    "product_catalog",
    "merchant_master",
    "staff_master",
    "customer_profiles",
    "customer_jobs",
    "customer_cards",
)


def parse_as_of(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


class Warehouse:
    """Staging inputs, stored outputs and the load parameters of one warehouse run."""

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        root: str | None = None,
        as_of=DEFAULT_AS_OF,
        calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
        staging_reader: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.staging_dir = staging_dir.rstrip("/")
        self.keeps_tables = root is not None
        self.root = (root or f"{shared_work_dir(spark)}/warehouse-{uuid.uuid4().hex[:12]}").rstrip("/")
        self.as_of = parse_as_of(as_of)
        self.calendar = calendar
        self._staging_reader = staging_reader
        self._stored: dict[str, DataFrame] = {}
        self._written: dict[str, dict[str, int]] = {}
        self._name_locks: dict[str, threading.RLock] = {}
        self.campaign_costs: DataFrame | None = None
        self._lock = threading.RLock()
        self.reports: dict[str, dict] = {}

    # ---------------------------------------------------------------- inputs
    def staging_path(self, table: str) -> str:
        return f"{self.staging_dir}/{table}.parquet"

    def source(self, table: str) -> DataFrame:
        """A staging table as Spark reads it (lazy; pruned and filtered at the scan)."""
        if self._staging_reader is not None:
            return self._staging_reader(table)
        return self.spark.read.parquet(self.staging_path(table))

    def has_source(self, table: str) -> bool:
        if self._staging_reader is not None:
            try:
                self._staging_reader(table)
                return True
            except Exception:
                return False
        path = self.staging_path(table)
        if "://" in path and not path.startswith("file:"):
            try:
                self.spark.read.parquet(path).schema
                return True
            except Exception:
                return False
        return os.path.exists(path.removeprefix("file:"))

    # --------------------------------------------------------------- outputs
    def _folder(self, path: str):
        """The Hadoop file system and path object of a folder in any store."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def versions(self, name: str) -> dict[int, bool]:
        """Version numbers of table ``name`` in storage, and whether each was written completely."""
        fs, folder = self._folder(f"{self.root}/{name}")
        if not fs.exists(folder):
            return {}
        found = {}
        for entry in fs.listStatus(folder):
            version = entry.getPath().getName().removeprefix("v")
            if version.isdigit():
                done, marker = self._folder(f"{self.root}/{name}/v{version}/_SUCCESS")
                found[int(version)] = done.exists(marker)
        return found

    def previous(self, name: str) -> DataFrame | None:
        """The newest complete version of table ``name``, also one that an earlier run stored.

        Not for tables stored in parts: their newest version may hold only some, see :meth:`published`.
        """
        complete = [v for v, done in self.versions(name).items() if done]
        if not complete:
            return None
        newest = self.spark.read.parquet(f"{self.root}/{name}/v{max(complete)}")
        if PART in newest.columns:
            raise ValueError(f"{name} is stored in parts; read it with published()")
        return newest

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              check: Callable[[], None] | None = None) -> DataFrame:
        """Replace the stored table ``name`` with ``df`` and return it as read back.

        Each replacement is a new version folder beside those of this and
        earlier runs, so a failed job leaves the version before it in place
        and a table can be rebuilt from itself. ``check`` runs after the
        write; if it raises, the new version is removed again.
        """
        version = self._write(name, df, partition_by, check)
        return self._register(name, {WHOLE: version})

    def store_parts(self, name: str, df: DataFrame, part: str, kept: dict[str, int] | None = None,
                    check: Callable[[], None] | None = None) -> DataFrame:
        """Store table ``name`` as one folder per value of the SQL expression ``part``, so that an update can replace single parts.

        The table then consists of ``df`` and of ``kept``, parts of earlier
        versions that are neither read nor written here.
        """
        version = self._write(name, df.withColumn(PART, F.expr(part)), [PART], check)
        target = f"{self.root}/{name}/v{version}"
        fs, folder = self._folder(target)
        made = [entry.getPath().getName() for entry in fs.listStatus(folder) if entry.isDirectory()]
        if not made and not kept:  # a table without rows still has columns
            made = ["no_rows"]
            df.limit(0).write.parquet(f"{target}/{made[0]}")
        return self._register(name, (kept or {}) | dict.fromkeys(made, version))

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None, check: Callable[[], None] | None) -> int:
        """Write ``df`` as the next version of table ``name`` and return its number."""
        version = max(self.versions(name), default=0) + 1
        target = f"{self.root}/{name}/v{version}"
        if partition_by:
            # few files per partition, and no task larger than AQE's advisory size
            df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(target)
        else:
            df.write.parquet(target)
        if check is not None:
            try:
                check()
            except Exception:
                fs, made = self._folder(target)
                fs.delete(made, True)
                raise
        return version

    def _register(self, name: str, parts: dict[str, int]) -> DataFrame:
        stored = self.read_parts(name, parts)
        with self._lock:
            self._stored[name] = stored
            self._written[name] = parts
        return stored

    def read_parts(self, name: str, parts: dict[str, int]) -> DataFrame:
        """The given parts of table ``name``, each from the version that holds it."""
        return self.spark.read.parquet(*[f"{self.root}/{name}/v{version}/{part}".rstrip("/") for part, version in parts.items()])

    def version(self, name: str, version: int) -> DataFrame:
        return self.read_parts(name, {WHOLE: version})

    def written_version(self, name: str) -> int:
        """The version of table ``name`` that this run wrote last."""
        return self._written[name][WHOLE]

    def written_parts(self, name: str) -> dict[str, int]:
        """The parts of table ``name`` as this run left them, and the version that holds each."""
        return self._written[name]

    def last_run(self) -> dict[str, dict[str, int]]:
        """For each table of the newest published run, the version that holds each of its parts."""
        record = self.previous(RUN_RECORD)
        if record is None:
            return {}
        tables: dict[str, dict[str, int]] = {}
        for r in record.where("version is not null").collect():
            # records of warehouses from before tables had parts name whole tables only
            tables.setdefault(r["name"], {})[r["part"] if "part" in record.columns else WHOLE] = r["version"]
        return tables

    def published(self, name: str) -> DataFrame | None:
        """Table ``name`` as of the newest published run; tables of unfinished runs are not seen."""
        parts = self.last_run().get(name)
        return self.read_parts(name, parts) if parts else None

    def publish(self) -> None:
        """Make all tables that this run wrote current in one step, by writing one record of their versions."""
        tables = self.last_run() | {name: parts for name, parts in self._written.items() if name != RUN_RECORD}
        rows = [(name, part, version) for name, parts in tables.items() for part, version in parts.items()]
        self.store(RUN_RECORD, self.spark.createDataFrame(rows, "name string, part string, version int").coalesce(1))

    def begin_load(self) -> None:
        """Start a new load: every layer is built again from the staging tables when next asked for."""
        with self._lock:
            self._stored.clear()

    def stored(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The stored table ``name``, building and storing it on first use.

        Builds of different tables may run concurrently; one table is built once.
        """
        with self._lock:
            if name in self._stored:
                return self._stored[name]
        with self.name_lock(name):
            if name in self._stored:
                return self._stored[name]
            return self.store(name, build(), partition_by)

    def name_lock(self, name: str) -> threading.RLock:
        """The lock that serialises builds of table ``name`` (other tables build concurrently)."""
        with self._lock:
            return self._name_locks.setdefault(name, threading.RLock())

    def is_stored(self, name: str) -> bool:
        return name in self._stored


_OPEN: dict[tuple, Warehouse] = {}
_OPEN_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, staging_dir: str, as_of=DEFAULT_AS_OF) -> Warehouse:
    """One warehouse per (session, staging folder, as_of), reused across jobs."""
    key = (spark.sparkContext.applicationId, os.path.abspath(staging_dir), str(parse_as_of(as_of)))
    with _OPEN_LOCK:
        wh = _OPEN.get(key)
        if wh is None:
            wh = Warehouse(spark, staging_dir, as_of=as_of)
            _OPEN[key] = wh
        return wh
