"""A versioned home for the account and ledger tables (and job logs).

Plain Parquet has no transactions, so changes are published as versions::

    root/data/<table>/seg=<id>/      Parquet written once by one job, never changed
    root/versions/v00000007.json     manifest: the segments of every table
                                     and the last ids issued

A job writes its new segments first and then publishes a manifest.  The
manifest is written under a temporary name and renamed into place, so
readers see either the old version or the complete new one, never a
partial write; several tables change together in one version.  A second
writer that loses the race for a version number gets ``CommitConflict``
and its segments stay unreferenced.  (On object stores without atomic
rename, keep one writer per store.)  Old segments and manifests are never
deleted by the store.

The ledger is laid out by calendar month (``month_start``) and sorted by
owner and date inside each month.  Appends add a segment.  Deletes write the
surviving rows as new segments, so reads need no join.

Small metadata files go through the Hadoop FileSystem API of the session,
so the same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kharcha import schema as S
from kharcha.sources.tables import read_declared

DECLARED = {"users": S.USERS, "expenses": S.EXPENSES}

_VERSION = re.compile(r"^v(\d{8})\.json$")
MONTH_COLUMN = "month_start"
SEGMENT_COLUMN = "seg"


class CommitConflict(RuntimeError):
    """Another writer published the version this job meant to publish."""


# ---------------------------------------------------------------- file helpers


class _Files:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def names(self, folder: str) -> list[str]:
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove_own_folder(self, path: str) -> None:
        """Delete a scratch folder that the calling job created in this run."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def rename(self, src: str, dst: str) -> bool:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        if fs.exists(d):
            return False
        return bool(fs.rename(s, d))


# ---------------------------------------------------------------- manifest


@dataclass
class Segment:
    path: str
    by_month: bool = False

    def to_json(self) -> dict:
        return {"path": self.path, "by_month": self.by_month}

    @staticmethod
    def from_json(d: dict) -> Segment:
        return Segment(d["path"], d.get("by_month", False))


@dataclass
class Version:
    number: int
    tables: dict[str, list[Segment]]
    last_ids: dict[str, int]
    note: str = ""

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.number,
                "tables": {t: [s.to_json() for s in segs] for t, segs in self.tables.items()},
                "last_ids": self.last_ids,
                "note": self.note,
            },
            indent=1,
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> Version:
        d = json.loads(text)
        tables = {t: [Segment.from_json(s) for s in segs] for t, segs in d["tables"].items()}
        return Version(
            d["version"],
            tables,
            {k: int(v) for k, v in d["last_ids"].items()},
            d.get("note", ""),
        )


# ---------------------------------------------------------------- the store


class LedgerStore:
    """Versioned tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = _Files(spark)

    # -- versions

    def _versions_dir(self) -> str:
        return f"{self.root}/versions"

    def version_numbers(self) -> list[int]:
        found = []
        for name in self.files.names(self._versions_dir()):
            m = _VERSION.match(name)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current(self) -> Version | None:
        numbers = self.version_numbers()
        return self.version(numbers[-1]) if numbers else None

    def version(self, number: int) -> Version:
        """A published version by its number."""
        return Version.from_json(self.files.read_text(f"{self._versions_dir()}/v{number:08d}.json"))

    def ensure_started(self) -> Version:
        """The current version, publishing an empty first version if there is none."""
        return self.current() or self.publish(None, {}, {}, note="start")

    def require_current(self) -> Version:
        v = self.current()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return v

    def publish(
        self,
        base: Version | None,
        tables: dict[str, list[Segment]],
        last_ids: dict[str, int],
        note: str = "",
    ) -> Version:
        """Publish a new version on top of ``base`` (which must still be current)."""
        number = (base.number if base else 0) + 1
        merged_tables = dict(base.tables) if base else {}
        merged_tables.update(tables)
        merged_ids = dict(base.last_ids) if base else {}
        merged_ids.update(last_ids)
        new = Version(number, merged_tables, merged_ids, note)
        pending = f"{self._versions_dir()}/_pending-{uuid.uuid4().hex}.json"
        self.files.write_text(pending, new.to_json())
        if not self.files.rename(pending, f"{self._versions_dir()}/v{number:08d}.json"):
            raise CommitConflict(f"version {number} of {self.root} already exists")
        return new

    # -- segments

    def table_dir(self, table: str) -> str:
        return f"{self.root}/data/{table}"

    def new_segment_path(self, table: str) -> str:
        """A fresh segment folder; the ``seg=`` form lets one scan read many segments."""
        return f"{self.table_dir(table)}/{SEGMENT_COLUMN}={uuid.uuid4().hex}"

    def write_segment(self, table: str, df: DataFrame, by_month: bool = False, distinct: bool = False) -> Segment:
        """Write ``df`` as a new segment of ``table`` (not yet published).

        Ledger segments are partitioned by ``month_start`` and, inside each
        month, range-partitioned and sorted by owner, date and id, so that
        Parquet statistics let per-owner and per-date reads skip row groups.
        With ``distinct=True`` copies of a ledger row are written once.
        """
        path = self.new_segment_path(table)
        if by_month:
            # The range key ends with id and the row's position, so neither one
            # owner's busy day nor a large group of identical copies can pile
            # into a single write task.  Copies that are written once must meet,
            # so then the position is left out.
            keys = [MONTH_COLUMN, "user_id", "date", "id"]
            laid_out = df.withColumn(MONTH_COLUMN, F.trunc("date", "month"))
            if distinct:
                laid_out = laid_out.repartitionByRange(*keys).distinct()
            else:
                laid_out = laid_out.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys, "_row").drop("_row")
            laid_out = laid_out.sortWithinPartitions(*keys)
            laid_out.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return Segment(path, by_month)

    def _owned(self, table: str, seg: Segment) -> bool:
        return seg.path.startswith(self.table_dir(table) + f"/{SEGMENT_COLUMN}=")

    def _scan(self, table: str, paths: list[str], by_month: bool, owned: bool) -> DataFrame:
        """One scan over ``paths``; the store's own segments share a base path,
        so any number of them is a single file scan with ``seg`` and
        ``month_start`` as partition columns."""
        declared = DECLARED.get(table)
        reader = self.spark.read
        if owned:
            reader = reader.option("basePath", self.table_dir(table))
        if declared is None:
            return reader.parquet(*paths).drop(SEGMENT_COLUMN)
        fields = list(declared.fields)
        if by_month:
            fields.append(T.StructField(MONTH_COLUMN, T.DateType(), True))
        if owned:
            fields.append(T.StructField(SEGMENT_COLUMN, T.StringType(), True))
        elif not by_month:
            return read_declared(self.spark, paths[0], declared) if len(paths) == 1 else reader.schema(declared).parquet(*paths)
        return reader.schema(T.StructType(fields)).parquet(*paths)

    def _read_group(self, table: str, paths: list[str], by_month: bool, owned: bool, months: list | None) -> DataFrame:
        declared = DECLARED.get(table)
        df = self._scan(table, paths, by_month, owned)
        if by_month:
            month = F.col(MONTH_COLUMN)
        elif table == "expenses":
            month = F.trunc("date", "month")
        else:
            month = None
        if month is not None and months is not None:
            wanted = [m for m in months if m is not None]
            only = month.isin(wanted) if wanted else F.lit(False)
            if wanted and not by_month:
                # The plain range reaches the Parquet scan, which a computed month does not.
                only = only & F.col("date").between(F.lit(min(wanted)), F.last_day(F.lit(max(wanted))))
            if any(m is None for m in months):
                only = only | month.isNull()
            df = df.where(only)
        return df.select(*declared.fieldNames()) if declared is not None else df

    def read(self, table: str, version: Version | None = None, months: list | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: current); None if the table is absent.

        ``months`` limits a ledger read to those ``month_start`` values (None
        for undated rows); month-partitioned segments prune the rest.  The
        store's own segments of one layout are read by a single scan, so a
        table built by many appends still plans as one scan per layout.
        """
        version = version or self.require_current()
        segs = version.tables.get(table)
        if segs is None:
            return None
        if not segs:
            declared = DECLARED.get(table)
            if declared is None:
                return None
            return self.spark.createDataFrame([], declared)
        groups: dict[tuple[bool, bool], list[str]] = {}
        frames = []
        for seg in segs:
            if self._owned(table, seg):
                groups.setdefault((seg.by_month, True), []).append(seg.path)
            else:
                frames.append(self._read_group(table, [seg.path], seg.by_month, False, months))
        for (by_month, owned), paths in groups.items():
            frames.append(self._read_group(table, paths, by_month, owned, months))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def has_table(self, table: str, version: Version | None = None) -> bool:
        version = version or self.current()
        return version is not None and table in version.tables


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Files(spark).exists(path)


def adopt_tables(
    spark: SparkSession,
    root: str,
    paths: dict[str, str],
    last_ids: dict[str, int] | None = None,
    by_month: tuple[str, ...] = (),
) -> LedgerStore:
    """Start a store whose first version serves existing Parquet tables in place.

    ``paths`` maps table names to folders; nothing is copied and the adopted
    folders are never written.  ``last_ids`` defaults to the largest stored id
    of the users and ledger tables.
    """
    store = LedgerStore(spark, root)
    if store.current() is not None:
        return store
    tables = {t: [Segment(p, t in by_month)] for t, p in paths.items()}
    ids = dict(last_ids or {})
    probe = Version(0, tables, {})
    for t in ("users", "expenses"):
        if t in tables and t not in ids:
            df = store.read(t, probe)
            ids[t] = int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    store.publish(None, tables, ids, note="adopt")
    return store
