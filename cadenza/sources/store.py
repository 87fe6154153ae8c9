"""A folder of warehouse tables published through versioned commits.

Parquet files are written once and never modified. Every write goes to a new
batch folder::

    <root>/data/<table>/batch=<id>/part-*.parquet                  plain tables
    <root>/data/<table>/batch=<id>/month_key=<yyyymm>/part-*.parquet  month-partitioned tables

and becomes visible only when a commit lists it. A commit is a small Parquet
table ``<root>/_commits/version=<n>`` that lists the current parts of every
table; Spark writes it in one job, so readers see either the previous version
or the next one, never a mix. That gives:

* several tables published together (a star rebuild switches five tables at once)
* month-level replacement (a refresh swaps the parts of the months it touched;
  a month left empty simply has no part any more)
* restartable jobs (staged batches stay until the commit that lists them)

One writer per store is assumed. Superseded batch folders are left in place
for readers still holding the previous version; removing them is a retention
decision outside this library.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import month_key
from cadenza.sources.schemas import MONTH_PARTITIONED, WAREHOUSE_TABLES

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("month_key", T.IntegerType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class Part:
    """One committed folder of a table (a whole batch, or one month of a batch)."""

    table: str
    path: str | None
    month_key: int | None = None
    note: str | None = None


@dataclass
class Change:
    """How a commit changes one table."""

    parts: list[Part] = field(default_factory=list)
    mode: str = "append"  # append | replace | replace_months | replace_parts
    months: list[int] | None = None  # for replace_months: months whose old parts are dropped
    dropped: list[Part] = field(default_factory=list)  # for replace_parts: parts that are dropped


class Store:
    """Committed warehouse tables under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None, *, new: bool = False
    ):
        """``new=True`` declares that ``root`` is a folder this run has just chosen and
        that nothing was committed there, so no read of its commits is needed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE_TABLES if schemas is None else schemas)
        self._version: int | None = None
        self._parts: list[Part] = []
        self._loaded = new

    # ------------------------------------------------------------ manifest
    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def refresh(self) -> None:
        """Reload the newest committed version from storage."""
        try:
            rows = (
                self.spark.read.schema(
                    T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("version", T.LongType(), True)])
                )
                .parquet(self.commits_dir)
                .select("version")
                .agg(F.max("version").alias("v"))
                .collect()
            )
            version = rows[0]["v"] if rows else None
        except AnalysisException:
            version = None
        if version is None:
            self._version, self._parts = None, []
        else:
            listing = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.commits_dir}/version={version}").collect()
            self._version = version
            self._parts = [Part(r["table_name"], r["path"], r["month_key"], r["note"]) for r in listing]
        self._loaded = True

    @property
    def version(self) -> int | None:
        if not self._loaded:
            self.refresh()
        return self._version

    def parts(self, table: str | None = None) -> list[Part]:
        if not self._loaded:
            self.refresh()
        return [p for p in self._parts if table is None or p.table == table]

    def has(self, table: str) -> bool:
        return any(p.path is not None for p in self.parts(table))

    # ------------------------------------------------------------ reading
    def read(self, table: str, months: list[int] | None = None) -> DataFrame:
        """The committed contents of ``table``; ``months`` limits a partitioned table to those months."""
        parts = self.parts(table)
        if months is not None:
            wanted = set(months)
            parts = [p for p in parts if p.month_key in wanted]
        return self.read_parts(table, parts)

    def read_parts(self, table: str, parts: list[Part], *, with_file: bool = False) -> DataFrame:
        """The rows of the given parts of ``table`` (committed or only staged).

        ``with_file`` adds ``_file``, the path of the file each row came from.
        """
        schema = self.schemas[table]
        paths = [p.path for p in parts if p.path is not None]
        out_cols = [f.name for f in schema.fields] + (["_file"] if with_file else [])
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("_file", F.lit(None).cast("string")) if with_file else empty

        def tagged(df: DataFrame) -> DataFrame:
            return df.withColumn("_file", F.col("_metadata.file_path")) if with_file else df

        if table in MONTH_PARTITIONED:
            read_schema = T.StructType(
                [f for f in schema.fields if f.name != "month_key"]
                + [T.StructField("batch", T.StringType(), True), T.StructField("month_key", T.IntegerType(), True)]
            )
            # Parts of a forked store may live under another root; each root is
            # read with its own base path so the month directories are discovered.
            marker = f"/data/{table}/"
            groups: dict[str, list[str]] = {}
            for path in paths:
                base = path[: path.index(marker) + len(marker) - 1]
                groups.setdefault(base, []).append(path)
            frames = [
                tagged(self.spark.read.schema(read_schema).option("basePath", base).parquet(*group)).drop("batch")
                for base, group in groups.items()
            ]
            df = frames[0]
            for other in frames[1:]:
                df = df.unionByName(other)
            return df.select(*out_cols)
        return tagged(self.spark.read.schema(schema).parquet(*paths)).select(*out_cols)

    # ------------------------------------------------------------ writing
    def new_batch_dir(self, table: str) -> str:
        batch = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        return f"{self.root}/data/{table}/batch={batch}"

    def stage(self, table: str, df: DataFrame) -> list[Part]:
        """Write ``df`` to a fresh batch folder of ``table``; nothing is visible until committed."""
        schema = self.schemas[table]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = self.new_batch_dir(table)
        if table in MONTH_PARTITIONED:
            if "month_key" not in out.columns:
                out = out.withColumn("month_key", month_key("started_at"))
            # Each task writes its rows of a month as one file sorted by start time, so
            # row-group statistics prune time filters. No extra shuffle: hashing on
            # month_key would send a whole month to one task.
            (
                out.sortWithinPartitions("month_key", "started_at")
                .write.mode("errorifexists")
                .option("compression", "zstd")
                .partitionBy("month_key")
                .parquet(path)
            )
            inner = T.StructType([f for f in schema.fields if f.name != "month_key"] + [T.StructField("month_key", T.IntegerType())])
            files = self.spark.read.schema(inner).parquet(path).inputFiles()
            months = sorted({int(f.split("month_key=")[1].split("/")[0]) for f in files})
            return [Part(table, f"{path}/month_key={m}", m) for m in months]
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return [Part(table, path)]

    def stage_rest(self, table: str, parts: list[Part], rest: Callable[[DataFrame], DataFrame]) -> list[Part]:
        """Write the rows that ``rest`` leaves of ``parts`` to a fresh batch folder; nothing is visible until committed.

        ``rest`` drops rows and changes none, so they stay in their month and, unless it shuffles them, in the order of
        their files. Each month is copied as it is read: no task holds its rows to sort them anew. A month left empty
        gets no part.
        """
        parts = [p for p in parts if p.path is not None]
        if table not in MONTH_PARTITIONED:
            return self.stage(table, rest(self.read_parts(table, parts))) if parts else []
        path, months = self.new_batch_dir(table), sorted({p.month_key for p in parts})

        def copied(month: int) -> list[Part]:
            copy = Part(table, f"{path}/month_key={month}", month)
            rows = rest(self.read_parts(table, [p for p in parts if p.month_key == month]))
            rows.drop("month_key").write.option("compression", "zstd").parquet(copy.path)
            return [] if self.read_parts(table, [copy]).isEmpty() else [copy]

        with ThreadPoolExecutor(max_workers=4) as pool:
            return [part for found in pool.map(copied, months) for part in found]

    def commit(self, changes: dict[str, Change]) -> int:
        """Publish all ``changes`` as one new version; returns the version number."""
        current = self.parts()
        touched = set(changes)
        kept = [p for p in current if p.table not in touched]
        for table, change in changes.items():
            old = [p for p in current if p.table == table]
            if change.mode == "append":
                kept += old
            elif change.mode == "replace_months":
                drop = set(change.months or [])
                kept += [p for p in old if p.month_key not in drop]
            elif change.mode == "replace_parts":
                drop_paths = {p.path for p in change.dropped}
                kept += [p for p in old if p.path not in drop_paths]
            elif change.mode != "replace":
                raise ValueError(f"unknown commit mode {change.mode!r}")
            kept += change.parts
        version = (self.version or 0) + 1
        rows = [(p.table, p.path, p.month_key, p.note) for p in kept] or [("_empty", None, None, None)]
        (
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.commits_dir}/version={version}")
        )
        self._version, self._parts, self._loaded = version, [p for p in kept if p.table != "_empty"], True
        return version

    def write(self, table: str, df: DataFrame, mode: str = "replace", months: list[int] | None = None) -> int:
        """Stage and commit one table in one step."""
        return self.commit({table: Change(self.stage(table, df), mode, months)})

    def fork(self, root: str) -> "Store":
        """A new store at ``root`` whose first version lists this store's current parts.

        No data is copied: files are immutable, so both stores read the same
        files, and each writes only under its own root from then on.
        """
        other = Store(self.spark, root, self.schemas)
        kept = self.parts()
        rows = [(p.table, p.path, p.month_key, p.note) for p in kept] or [("_empty", None, None, None)]
        (
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(f"{other.commits_dir}/version=1")
        )
        other._version, other._parts, other._loaded = 1, list(kept), True
        return other

    # ------------------------------------------------------------ bookkeeping
    def notes(self, table: str) -> list[Part]:
        """Marker entries (no data) recorded under ``table``, e.g. finished steps of a job."""
        return [p for p in self.parts(table) if p.path is None]
