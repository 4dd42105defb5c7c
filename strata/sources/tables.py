"""Versioned tables over plain Parquet: snapshots, history and time travel.

Every write lands in a fresh folder ``<table>/data/write_id=<id>/`` through Spark's
job commit, and only then is one row appended to ``<table>/_history``. A reader
looks up one history row and scans what it names, so a write that fails or is
stopped half-way is never visible, and old versions never change.

A version is a list of fragments: a write folder, optionally minus some
partition values. Rewriting a few partitions (a delete, a correction) writes
only those partitions and lets the new version keep every other partition from
the folders it already had: copy-on-write per partition. Where each row can be judged
alone, the tasks that read the rows also write them, without a shuffle. A restore copies
the fragment list of the old version, without moving data.

Batches can also be upserted by a key: each version then stores only the rows
that its batch changed, and a read resolves every key to its latest batch.

Old versions can be expired. Their history rows stay, their data goes as far as
no readable version shares it, and reading them is an error.

The table assumes a single writer at a time. Version numbers start at 0.
"""

from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from strata.functions import broadcast_if_few, first_by_order, first_of_repeated
from strata.session import CODEC, small_tasks, stored

HISTORY_SCHEMA = (
    "version BIGINT, timestamp TIMESTAMP, operation STRING, operationParameters MAP<STRING,STRING>, "
    "schema STRING, partition_by ARRAY<STRING>, fragments STRING, tags MAP<STRING,STRING>"
)
HISTORY_COLUMNS = ["version", "timestamp", "operation", "operationParameters"]
# The partition column that tells the folders of a table's writes apart.
WRITE_ID = "write_id"
# The folder name that Spark gives to rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Least size of the files of a compacted partition that needs more than one.
FILE_BYTES = 128 * 1024 * 1024
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class TableError(RuntimeError):
    """A table operation that must not go through (unknown version, type change...)."""


@dataclass(frozen=True)
class Fragment:
    """A write folder, minus the partition values later versions rewrote.

    Where the values that a folder holds are known, ``only`` lists those still in use instead.
    """

    folder: str
    exclude: tuple = field(default=())
    only: tuple | None = None

    def to_json(self) -> dict:
        kept = {} if self.only is None else {"only": list(self.only)}
        return {"folder": self.folder, "exclude": list(self.exclude), **kept}

    @staticmethod
    def from_json(d: dict) -> "Fragment":
        return Fragment(d["folder"], tuple(d.get("exclude") or ()), None if d.get("only") is None else tuple(d["only"]))

    def without(self, values: list) -> "Fragment":
        """This fragment after a later version rewrote the partitions of these values."""
        if self.only is not None:
            return Fragment(self.folder, only=tuple(v for v in self.only if v not in values))
        return Fragment(self.folder, tuple(sorted({*self.exclude, *values}, key=_nulls_last)))

    def uses(self, value: str | None) -> bool:
        return value not in self.exclude if self.only is None else value in self.only


@dataclass(frozen=True)
class Version:
    version: int
    timestamp: datetime
    operation: str
    parameters: dict
    schema: StructType
    partition_by: tuple
    fragments: tuple
    tags: dict = field(default_factory=dict)

    @property
    def rewritten(self) -> list | None:
        """Partition values this version rewrote; None when it replaced everything."""
        value = self.tags.get("rewritten")
        return None if value is None else json.loads(value)


def _nulls_last(value) -> tuple:
    return value is None, value


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _partition_text(value) -> str | None:
    if value is None:
        return None
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def _outside(column: str, values: tuple) -> Column:
    """Rows whose partition value is not among ``values`` (None stands for NULL)."""
    text = F.col(column).cast("string")
    present = [v for v in values if v is not None]
    keep = F.lit(True)
    if present:
        keep = F.coalesce(~text.isin(*present), F.lit(True))
    if None in values:
        keep = keep & F.col(column).isNotNull()
    return keep


def _inside(column: str, values: list) -> Column:
    text = F.col(column).cast("string")
    present = [v for v in values if v is not None]
    match = text.isin(*present) if present else F.lit(False)
    if None in values:
        match = match | F.col(column).isNull()
    return F.coalesce(match, F.lit(False))


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Additive schema evolution: keep stored columns, append new ones, reject type changes."""
    by_name = {f.name: f for f in incoming.fields}
    for f in stored.fields:
        if f.name in by_name and by_name[f.name].dataType != f.dataType:
            raise TableError(
                f"column {f.name} is {f.dataType.simpleString()} in the table "
                f"but {by_name[f.name].dataType.simpleString()} in the write"
            )
    known = {f.name for f in stored.fields}
    return StructType([*stored.fields, *[f for f in incoming.fields if f.name not in known]])


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; those the frame lacks are NULL."""
    present = set(df.columns)
    return df.select(
        *[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class VersionedTable:
    """A table at ``path`` with numbered, readable versions."""

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        """``new=True`` declares a path this job just chose and nothing wrote yet."""
        self.spark = spark
        self.path = path.rstrip("/")
        # History rows seen or written by this handle; a single writer keeps it exact.
        self._rows: list | None = [] if new else None
        # The parsed form of ``_rows``, rebuilt when the rows change.
        self._parsed: tuple | None = None
        # Partition values the last copy-on-write change rewrote (None: all of them).
        self.last_touched: list | None = None
        self._expired: set[int] = set()
        # Folders that this handle wrote, the only ones it may delete.
        self._written: set[str] = set()

    # ----------------------------------------------------------------- reading
    def _history_rows(self) -> list:
        if self._rows is None:
            self._rows = self._load_history()
        return self._rows

    def refresh(self) -> None:
        """Forget cached history, e.g. after another writer committed."""
        self._rows = None

    def _load_history(self) -> list:
        try:
            # A glob: a table never written has no history folder, and a glob that
            # matches nothing fails without logging a missing-path trace.
            hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.path}/_histor[y]")
            rows = [r.asDict() for r in hist.withColumn("_micros", F.unix_micros("timestamp")).collect()]
            # Rows without a version are notes that expire earlier ones.
            notes = [r["operationParameters"]["versions"] for r in rows if r["version"] is None]
            self._expired = {v for note in notes for v in json.loads(note)}
            return sorted((r for r in rows if r["version"] is not None), key=lambda r: r["version"])
        except AnalysisException as exc:  # a table that was never written has no history folder
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def versions(self) -> list[Version]:
        rows = self._history_rows()
        if self._parsed is not None and self._parsed[0] is rows:
            return self._parsed[1]
        out = []
        for r in rows:
            out.append(
                Version(
                    version=r["version"],
                    timestamp=EPOCH + timedelta(microseconds=r["_micros"]),
                    operation=r["operation"],
                    parameters=dict(r["operationParameters"] or {}),
                    schema=StructType.fromJson(json.loads(r["schema"])),
                    partition_by=tuple(r["partition_by"] or ()),
                    fragments=tuple(Fragment.from_json(d) for d in json.loads(r["fragments"])),
                    tags=dict(r["tags"] or {}),
                )
            )
        self._parsed = (rows, out)
        return out

    def exists(self) -> bool:
        return bool(self._history_rows())

    def current(self) -> Version | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def version_with(self, tags: dict) -> int | None:
        """The version that carries all these tags: a write that names its run is done once, however often it is tried."""
        for v in reversed(self.versions()):
            if tags.items() <= v.tags.items():
                return v.version
        return None

    def version_info(self, version: int | None = None) -> Version:
        vs = self.versions()
        if not vs:
            raise TableError(f"table {self.path} has no versions")
        if version is None:
            return vs[-1]
        for v in vs:
            if v.version == version:
                return v
        raise TableError(f"table {self.path} has no version {version}; latest is {vs[-1].version}")

    def version_as_of(self, moment: datetime) -> int:
        """The last version written at or before ``moment``."""
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=timezone.utc)
        chosen = None
        for v in self.versions():
            if v.timestamp <= moment:
                chosen = v.version
        if chosen is None:
            raise TableError(f"table {self.path} has no version at or before {moment.isoformat()}")
        return chosen

    def read(self, version: int | None = None, as_of: datetime | None = None) -> DataFrame:
        """The rows of a version (default: the current one), columns in stored order."""
        if as_of is not None:
            version = self.version_as_of(as_of)
        info = self.version_info(version)
        if not self.is_readable(info.version):
            raise TableError(f"version {info.version} of table {self.path} has expired")
        return self._read(info)

    def is_readable(self, version: int) -> bool:
        """Whether a version exists and has not expired."""
        return any(v.version == version for v in self.versions()) and version not in self._expired

    def upserts(self, version: int | None = None) -> DataFrame:
        """All rows that the batches of an upserted table hold, replaced ones too, with their batch column."""
        v = self.version_info(version)
        folders = [f"{self.path}/{frag.folder}" for frag in v.fragments]
        rows = self.spark.read.schema(v.schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(*v.schema.names, v.tags["upsert_batch"])

    def _read(self, v: Version, latest_of=first_by_order) -> DataFrame:
        if not v.fragments:
            return self.spark.createDataFrame([], v.schema)
        if "upsert_key" in v.tags:
            latest = latest_of(self.upserts(v.version), [v.tags["upsert_key"]], [F.col(v.tags["upsert_batch"]).desc_nulls_last()])
            return latest.select(*v.schema.names)
        divided_by = v.partition_by[0] if v.partition_by else v.tags.get("replace_by")
        if divided_by is None:
            # Unpartitioned folders share one scan.
            folders = [f"{self.path}/{frag.folder}" for frag in v.fragments]
            return self.spark.read.schema(v.schema).parquet(*folders).select(*v.schema.names)
        # One scan over all folders; replaced partitions are filtered out by folder and value.
        folders: dict[tuple, list[str]] = {}
        for frag in v.fragments:
            folders.setdefault((frag.exclude, frag.only), []).append(frag.folder)
        paths = [f"{self.path}/{frag.folder}" for frag in v.fragments]
        df = self.spark.read.schema(v.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        if any(exclude or only is not None for exclude, only in folders):
            write = lambda folder: folder.rpartition("=")[2]
            current = [
                F.col(WRITE_ID).isin(*map(write, names))
                & (_outside(divided_by, exclude) if only is None else _inside(divided_by, list(only)))
                for (exclude, only), names in folders.items()
            ]
            df = df.where(reduce(Column.__or__, current))
        return df.select(*v.schema.names)

    def compact(self, at: datetime | None = None, partition_by: list[str] | tuple | None = None) -> int:
        """Publish the current rows anew in one folder, when many small rewrites slow down reads.

        ``partition_by`` deals the table out anew; by default its partitioning stays. Each partition
        gets one file, or several of FILE_BYTES and more if it is large.
        """
        cur = self.version_info()
        columns = cur.partition_by if partition_by is None else tuple(partition_by)
        rows = self._read(cur, latest_of=first_of_repeated)
        folder = self._write_folder(self._dealt_by_size(rows, cur, columns[0]) if columns else rows, columns, dealt=True)
        unchanged = {"rewritten": "[]"} if columns == cur.partition_by else {}
        return self._commit("OPTIMIZE", {}, cur.schema, columns, [Fragment(folder)], at, unchanged)

    def _dealt_by_size(self, rows: DataFrame, v: Version, column: str) -> DataFrame:
        """The rows of a version, those of a partition in one task, or in several if they fill more files."""
        folders = sorted({frag.folder for frag in v.fragments})
        if not folders:
            return rows
        stored_bytes = sum(files.getContentSummary(path).getLength() for path, files in map(self._storage, folders))
        reader = self.spark.read.schema(v.schema).option("basePath", f"{self.path}/data")
        stored_rows = reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).count()
        # Twice the size: the estimate may be high, and files must not get small.
        rows_per_task = max(1, int(2 * FILE_BYTES * max(stored_rows, 1) / max(stored_bytes, 1)))
        value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
        large = rows.groupBy(value.alias("value")).count().where(F.col("count") > rows_per_task).collect()
        part = F.lit(0)
        if large:
            tasks = F.create_map(*[F.lit(x) for r in large for x in (r["value"], r["count"] // rows_per_task + 1)])
            part = F.pmod(F.xxhash64(*rows.columns), F.coalesce(tasks[value], F.lit(1)))
        return rows.repartition(column, part)

    def changed_partitions(self, old: int, new: int) -> list | None:
        """Partition values whose rows may differ between two versions (None: any)."""
        lo, hi = sorted((old, new))
        versions = [v for v in self.versions() if lo < v.version <= hi]
        if not self.version_info(lo).partition_by:
            return None
        changed: set = set()
        for v in versions:
            if v.rewritten is None:
                return None
            changed.update(v.rewritten)
        return sorted(changed, key=_nulls_last)

    def diff(self, old: int, new: int) -> DataFrame:
        """Rows removed and added from ``old`` to ``new`` (multiset difference of whole rows).

        Only partitions some version in between rewrote are compared; the others
        are shared folders and cannot differ. Checksums of 96 bits find the rows
        that may differ, so that only those are compared as a whole.
        """
        a, b = self.read(old), self.read(new)
        changed = self.changed_partitions(old, new)
        if changed is not None:
            pc = self.version_info(old).partition_by[0]
            a, b = a.where(_inside(pc, changed)), b.where(_inside(pc, changed))
        if a.schema == b.schema:
            a, b = self._unlike(a, b)
        removed = a.exceptAll(b).select(F.lit("removed").alias("change"), "*")
        added = b.exceptAll(a).select(F.lit("added").alias("change"), "*")
        return removed.unionByName(added)

    def _unlike(self, a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both frames without the rows whose checksums occur as often in one as in the other."""
        # NULLs do not count in a checksum, so it covers their places too.
        cells = [*map(F.col, a.columns), *(F.col(c).isNull() for c in a.columns)]
        key, check = F.xxhash64(*cells).alias("_key"), F.hash(*cells).cast("bigint")
        sums = a.select(key, F.lit(1).alias("n"), check.alias("check")).unionByName(b.select(key, F.lit(-1).alias("n"), (-check).alias("check")))
        unlike = sums.groupBy("_key").agg(F.sum("n").alias("n"), F.sum("check").alias("check")).where("n != 0 OR check != 0")
        keys, _ = broadcast_if_few(stored(unlike.select("_key"), "unlike-rows"))
        return tuple(df.withColumn("_key", key).join(keys, "_key", "left_semi").drop("_key") for df in (a, b))

    def read_between(self, column: str, low, high, version: int | None = None) -> DataFrame:
        """Rows with ``column`` in [low, high] (NULLs excluded); on the partition
        column only the folders of that range are listed and scanned."""
        df = self.read(version)
        return df.where(F.col(column).between(F.lit(low).cast(df.schema[column].dataType),
                                              F.lit(high).cast(df.schema[column].dataType)))

    def history(self) -> DataFrame:
        """version, timestamp, operation and operationParameters, newest first."""
        hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.path}/_history")
        return hist.where("version IS NOT NULL").select(*HISTORY_COLUMNS).orderBy(F.desc("version"))

    # ----------------------------------------------------------------- writing
    def _write_folder(self, df: DataFrame, partition_by: tuple, dealt: bool = False) -> str:
        """Write a new folder; ``dealt`` rows already lie together by partition value, or nearly so."""
        folder = f"data/{WRITE_ID}=w{uuid.uuid4().hex}"
        writer = df
        if partition_by and not dealt:
            # Cluster rows by partition value so each folder gets few files; AQE
            # splits a hot partition value into several tasks.
            writer = df.hint("rebalance", *partition_by)
        w = writer.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        # A stream's rows have a session of their own, whose settings count.
        with small_tasks(df.sparkSession) if partition_by else nullcontext():
            w.parquet(f"{self.path}/{folder}", compression=CODEC)
        self._written.add(folder)
        return folder

    def _log(self, rows: list[tuple]) -> None:
        """Append history rows in one file. They are one literal, so no Python worker starts for them."""
        fields = StructType.fromDDL(HISTORY_SCHEMA).names
        micros = lambda value: (value - EPOCH) // timedelta(microseconds=1) if isinstance(value, datetime) else value
        text = json.dumps([dict(zip(fields, map(micros, row))) for row in rows])
        plain = HISTORY_SCHEMA.replace("TIMESTAMP", "BIGINT")
        log = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"ARRAY<STRUCT<{plain}>>")))
        log = log.withColumn("timestamp", F.timestamp_micros("timestamp"))
        log.write.mode("append").parquet(f"{self.path}/_history")

    def _commit(
        self,
        operation: str,
        parameters: dict,
        schema: StructType,
        partition_by: tuple,
        fragments: list[Fragment],
        at: datetime | None,
        tags: dict | None = None,
    ) -> int:
        cur = self.current()
        version = 0 if cur is None else cur.version + 1
        at = at or _now()
        if at.tzinfo is None:
            at = at.replace(tzinfo=timezone.utc)
        row = (
            version,
            at,
            operation,
            {k: str(v) for k, v in parameters.items()},
            schema.json(),
            list(partition_by),
            json.dumps([f.to_json() for f in fragments]),
            {k: str(v) for k, v in (tags or {}).items()},
        )
        self._log([row])
        cached = dict(zip(["version", "timestamp", "operation", "operationParameters", "schema", "partition_by", "fragments", "tags"], row))
        cached["_micros"] = (row[1] - EPOCH) // timedelta(microseconds=1)
        self._rows = sorted([*self._history_rows(), cached], key=lambda r: r["version"])
        return version

    def overwrite(
        self,
        df: DataFrame,
        partition_by: list[str] | tuple = (),
        at: datetime | None = None,
        operation: str = "WRITE",
        parameters: dict | None = None,
        tags: dict | None = None,
        in_place: bool = False,
    ) -> int:
        """Replace all rows. New input columns are appended to the stored schema,
        stored columns the input lacks read as NULL, and a type change fails
        before anything is written. Say ``in_place`` if the rows come straight from a
        table with the same partitions: they are then written without a shuffle."""
        partition_by = tuple(partition_by)
        cur = self.current()
        schema = df.schema if cur is None else merge_schemas(cur.schema, df.schema)
        folder = self._write_folder(align(df, schema), partition_by, dealt=in_place)
        params = {"mode": "Overwrite", "partitionBy": json.dumps(list(partition_by))}
        params.update(parameters or {})
        return self._commit(operation, params, schema, partition_by, [Fragment(folder)], at, tags)

    def append(
        self,
        df: DataFrame,
        at: datetime | None = None,
        tags: dict | None = None,
        partition_by: list[str] | tuple = (),
    ) -> int:
        """Add rows as a new version without rewriting earlier ones.

        ``partition_by`` applies when the append creates the table.
        """
        cur = self.current()
        if cur is None:
            return self.overwrite(df, partition_by=partition_by, at=at, parameters={"mode": "Append"}, tags=tags)
        if "upsert_key" in cur.tags:
            raise TableError("rows of an upserted table have a batch: use append_batches")
        schema = merge_schemas(cur.schema, df.schema)
        folder = self._write_folder(align(df, schema), cur.partition_by)
        params = {"mode": "Append", "partitionBy": json.dumps(list(cur.partition_by))}
        fragments = [*cur.fragments, Fragment(folder)]
        return self._commit("WRITE", params, schema, cur.partition_by, fragments, at, {"rewritten": "[]", **(tags or {})})

    def append_batches(
        self,
        df: DataFrame,
        batch_column: str,
        at: datetime | None = None,
        operation: str = "WRITE",
        parameters: dict | None = None,
        upsert_key: str | None = None,
    ) -> list[int]:
        """Append each value of ``batch_column`` as its own version, in ascending order.

        One Spark job writes every batch into its own sub-folder and one history
        write commits all the versions, so a backfill of N daily loads costs two
        jobs instead of 2N, and either every version appears or none does.
        Version k holds the batches up to the k-th; earlier rows are never
        rewritten. The batch column itself is not stored.

        With ``upsert_key``, a row replaces the rows of earlier batches that share its key.
        A batch may hold a key once.
        """
        cur = self.current()
        if cur is not None and (cur.partition_by or cur.tags.get("upsert_key") != upsert_key):
            raise TableError("batched appends need an unpartitioned table, and the key it was created with")
        kind = {"upsert_key": upsert_key, "upsert_batch": batch_column} if upsert_key else {}
        data = df.drop(batch_column)
        schema = data.schema if cur is None else merge_schemas(cur.schema, data.schema)
        folder = f"data/{WRITE_ID}=w{uuid.uuid4().hex}"
        dealt = align(df, StructType([*schema.fields, df.schema[batch_column]])).hint("rebalance", batch_column)
        with small_tasks(df.sparkSession):
            dealt.write.mode("errorifexists").partitionBy(batch_column).parquet(f"{self.path}/{folder}", compression=CODEC)
        # The written batch folders, from the listing of the new folder only.
        listed = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}").inputFiles()
        prefix = f"{batch_column}="
        batches: dict[str, str] = {}
        for file in listed:
            parts = file.split("/")
            for i, part in enumerate(parts):
                if part.startswith(prefix):
                    batches[part[len(prefix):]] = "/".join([folder, part])
        fragments = list(cur.fragments) if cur else []
        first = 0 if cur is None else cur.version + 1
        when = at or _now()
        if when.tzinfo is None:
            when = when.replace(tzinfo=timezone.utc)
        rows = []
        numeric = isinstance(df.schema[batch_column].dataType, NumericType)
        # Values in their own order; days sort as text, a missing value comes last.
        place = lambda value: (value == NULL_PARTITION, float(value) if numeric and value != NULL_PARTITION else value)
        for offset, value in enumerate(sorted(batches, key=place)):
            fragments = [*fragments, Fragment(batches[value])]
            params = {"mode": "Append", "partitionBy": "[]", **(parameters or {})}
            rows.append(
                (
                    first + offset,
                    when,
                    operation,
                    {k: str(v) for k, v in params.items()},
                    schema.json(),
                    [],
                    json.dumps([f.to_json() for f in fragments]),
                    {batch_column: value, "rewritten": "[]", **kind},
                )
            )
        self._written.update(batches.values())
        if rows:
            self._log(rows)
        self._rows = None
        return [r[0] for r in rows]

    def withdraw_batch(self, batch_column: str, value: str, at: datetime | None = None) -> int:
        """Publish the table without the rows of one batch that :meth:`append_batches` wrote.

        Each batch has a folder of its own, so no row is read or written. A batch that the table
        lacks is no error: the new version then equals the one before.
        """
        cur = self.version_info()
        if cur.partition_by:
            raise TableError("only batches of an unpartitioned table can be withdrawn")
        kept = [frag for frag in cur.fragments if not frag.folder.endswith(f"/{batch_column}={value}")]
        tags = {k: cur.tags[k] for k in (batch_column, "upsert_key", "upsert_batch") if k in cur.tags}
        return self._commit("DELETE", {"predicate": f"{batch_column} = '{value}'"}, cur.schema, (), kept, at, tags)

    def replace_batches(self, df: DataFrame, batch_column: str, column: str, changed: dict, at: datetime | None = None) -> list[int]:
        """Publish each value of ``batch_column`` as its own version that renews some values of ``column``.

        ``changed`` names, for each batch, all values of ``column`` that it renews: its rows replace
        every earlier row with these values, and a value without rows disappears. A batch must
        have rows. One job writes all batches, each in one folder; values that no batch renews are
        never rewritten. Both lists are bounded by the calendar if batches and values are days.
        """
        cur = self.current()
        if cur is not None and cur.tags.get("replace_by") != column:
            raise TableError(f"table {self.path} is not renewed by {column}")
        data = df.drop(batch_column)
        schema = data.schema if cur is None else merge_schemas(cur.schema, data.schema)
        prefix = f"w{uuid.uuid4().hex}-"
        rows = align(df, StructType([*schema.fields, df.schema[batch_column]]))
        rows = rows.withColumn(WRITE_ID, F.concat(F.lit(prefix), F.col(batch_column).cast("string"))).drop(batch_column)
        with small_tasks(df.sparkSession):
            rows.hint("rebalance", WRITE_ID).write.mode("append").partitionBy(WRITE_ID).parquet(f"{self.path}/data", compression=CODEC)
        fragments, log = list(cur.fragments) if cur else [], []
        for version, batch in enumerate(sorted(changed), 0 if cur is None else cur.version + 1):
            values = sorted(map(_partition_text, changed[batch]), key=_nulls_last)
            folder = f"data/{WRITE_ID}={prefix}{_partition_text(batch)}"
            self._written.add(folder)
            fragments = [f for f in (old.without(values) for old in fragments) if f.only] + [Fragment(folder, only=tuple(values))]
            params = {"mode": "Overwrite", "replaceBy": column}
            tags = {batch_column: _partition_text(batch), "replace_by": column, "rewritten": json.dumps(values)}
            log.append((version, at or _now(), "WRITE", params, schema.json(), [], json.dumps([f.to_json() for f in fragments]), tags))
        if log:
            self._log(log)
        self._rows = None
        return [row[0] for row in log]

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: list,
        operation: str,
        parameters: dict,
        at: datetime | None = None,
        tags: dict | None = None,
        in_place: bool = False,
    ) -> int:
        """Publish ``df`` as the whole content of the given partition values.

        Other partitions are kept by reference. Partition values absent from
        ``df`` disappear. On an unpartitioned table ``df`` replaces everything.
        ``in_place`` rows are written by the tasks that hold them.
        """
        cur = self.version_info()
        schema = merge_schemas(cur.schema, df.schema)
        if not cur.partition_by:
            folder = self._write_folder(align(df, schema), ())
            return self._commit(operation, parameters, schema, (), [Fragment(folder)], at, tags)
        texts = sorted({_partition_text(p) for p in partitions}, key=_nulls_last)
        tags = {"rewritten": json.dumps(texts), **(tags or {})}
        kept = [f for f in (old.without(texts) for old in cur.fragments) if f.only != ()]
        if not texts:
            return self._commit(operation, parameters, schema, cur.partition_by, kept, at, tags)
        pc = cur.partition_by[0]
        fresh = align(df.where(_inside(pc, texts)), schema)
        folder = self._write_folder(fresh, cur.partition_by, dealt=in_place)
        return self._commit(operation, parameters, schema, cur.partition_by, [*kept, Fragment(folder)], at, tags)

    def rewrite(
        self,
        touched: DataFrame,
        transform,
        operation: str,
        parameters: dict,
        at: datetime | None = None,
        tags: dict | None = None,
        in_place: bool = False,
    ) -> int:
        """Copy-on-write change: ``touched`` lists the partition values that change
        (a frame with the partition column), ``transform`` maps the current rows of
        those partitions to their new rows.

        Say ``in_place`` if ``transform`` shuffles none of the rows that it keeps, and deals out
        those it adds by partition: the rows then go to storage without a shuffle."""
        cur = self.version_info()
        current = self._read(cur)
        self.last_touched = None
        if not cur.partition_by:
            return self.replace_partitions(transform(current), [], operation, parameters, at, tags)
        pc = cur.partition_by[0]
        # Bounded by the number of partitions, not by the rows.
        values = [r[0] for r in touched.select(pc).distinct().collect()]
        self.last_touched = values
        texts = [_partition_text(v) for v in values]
        if not texts:
            return self.replace_partitions(current.limit(0), [], operation, parameters, at, tags)
        affected = current.where(_inside(pc, texts))
        return self.replace_partitions(transform(affected), values, operation, parameters, at, tags, in_place)

    def delete_where(self, predicate: Column, predicate_text: str, at: datetime | None = None) -> int:
        """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
        cur = self.version_info()
        matched = self._read(cur).where(predicate)

        def keep(df: DataFrame) -> DataFrame:
            return df.where(~F.coalesce(predicate, F.lit(False)))

        return self.rewrite(matched, keep, "DELETE", {"predicate": predicate_text}, at, in_place=True)

    def delete_matching(
        self, key: Column, keys: DataFrame, predicate_text: str, at: datetime | None = None, tags: dict | None = None
    ) -> int:
        """Remove rows whose ``key`` value is one of ``keys`` (a one-column frame).

        Planned as semi and anti joins, so the key list may be as large as the
        table. Every task gets a copy of it if its count allows, and no row moves then.
        """
        cur = self.version_info()
        key_name = keys.columns[0]
        wanted, few = broadcast_if_few(keys.select(F.col(key_name).alias("_key")).where(F.col("_key").isNotNull()).distinct())
        matched = self._read(cur).withColumn("_key", key).join(wanted, "_key", "left_semi")

        def keep(df: DataFrame) -> DataFrame:
            return df.withColumn("_key", key).join(wanted, "_key", "left_anti").drop("_key")

        return self.rewrite(matched, keep, "DELETE", {"predicate": predicate_text}, at, tags, in_place=few)

    def update_where(
        self, predicate: Column, assignments: dict[str, Column], predicate_text: str, at: datetime | None = None
    ) -> int:
        """Set columns of rows where ``predicate`` is true; every assignment sees old values."""
        cur = self.version_info()
        matched = self._read(cur).where(predicate)
        hit = F.coalesce(predicate, F.lit(False))

        def change(df: DataFrame) -> DataFrame:
            return df.select(
                *[
                    F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                    if c in assignments
                    else F.col(c)
                    for c in df.columns
                ]
            )

        return self.rewrite(matched, change, "UPDATE", {"predicate": predicate_text}, at, in_place=self._keeps_partition(assignments))

    def update_matching(
        self,
        key: Column,
        keys: DataFrame,
        assignments: dict[str, Column],
        predicate_text: str,
        at: datetime | None = None,
    ) -> int:
        """Set columns of rows whose ``key`` value is one of ``keys``; other rows unchanged."""
        cur = self.version_info()
        key_name = keys.columns[0]
        wanted, few = broadcast_if_few(keys.select(F.col(key_name).alias("_key")).where(F.col("_key").isNotNull()).distinct())
        matched = self._read(cur).withColumn("_key", key).join(wanted, "_key", "left_semi")

        def change(df: DataFrame) -> DataFrame:
            marked = wanted.withColumn("_hit", F.lit(True))
            flagged = df.withColumn("_key", key).join(F.broadcast(marked) if few else marked, "_key", "left")
            hit = F.coalesce(F.col("_hit"), F.lit(False))
            return flagged.select(
                *[
                    F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                    if c in assignments
                    else F.col(c)
                    for c in df.columns
                ]
            )

        return self.rewrite(matched, change, "UPDATE", {"predicate": predicate_text}, at, in_place=few and self._keeps_partition(assignments))

    def _keeps_partition(self, assignments: dict) -> bool:
        """Whether an update leaves every row in its partition."""
        return not set(self.version_info().partition_by) & set(assignments)

    def restore(self, version: int, at: datetime | None = None) -> int:
        """Publish the contents of an earlier version as a new version."""
        old = self.version_info(version)
        if not self.is_readable(old.version):
            raise TableError(f"version {version} of table {self.path} has expired")
        return self._commit("RESTORE", {"version": str(version)}, old.schema, old.partition_by, list(old.fragments), at)

    # ----------------------------------------------------------------- expiry
    def expire(self, versions: list[int], at: datetime | None = None) -> list[str]:
        """Make versions unreadable for good and delete the rows that only they hold.

        Versions share folders: a folder goes once no readable version uses it, and of a
        partitioned folder the partitions that none uses. The history rows stay. Only data
        that this handle wrote is deleted. The paths of older data are returned, to be
        removed by whoever looks after the storage. The current version cannot expire.
        """
        gone = sorted({self.version_info(v).version for v in versions} - self._expired)
        if self.version_info().version in gone:
            raise TableError("the current version cannot expire")
        if not gone:
            return []
        # First the note: a stop in between leaves data that nobody can read, never a version without its data.
        self._log([(None, at or _now(), "EXPIRE", {"versions": json.dumps(gone)}, None, None, None, None)])
        self._expired.update(gone)
        readable: dict[str, list[Fragment]] = {}
        for v in self.versions():
            for frag in v.fragments if v.version not in self._expired else ():
                readable.setdefault(frag.folder, []).append(frag)
        left = []
        for folder in sorted({frag.folder for v in gone for frag in self.version_info(v).fragments}):
            for part in self._unused_parts(folder, readable.get(folder, [])):
                if folder in self._written:
                    self._delete(part)
                else:
                    left.append(f"{self.path}/{part}")
        return left

    def _unused_parts(self, folder: str, users: list[Fragment]) -> list[str]:
        """The folder itself if no readable version uses it, else those of its partitions that none uses."""
        if not users:
            return [folder]
        if all(frag.only is None and not frag.exclude for frag in users):
            return []
        path, files = self._storage(folder)
        names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
        values = {name: unquote(name.partition("=")[2]) for name in names if "=" in name}
        return [f"{folder}/{n}" for n, v in sorted(values.items()) if not any(f.uses(None if v == NULL_PARTITION else v) for f in users)]

    def _storage(self, folder: str) -> tuple:
        """A folder of this table as a path of Spark's storage layer, and the file system that holds it."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        return path, path.getFileSystem(context._jsc.hadoopConfiguration())

    def _delete(self, part: str) -> None:
        path, files = self._storage(part)
        files.delete(path, True)
