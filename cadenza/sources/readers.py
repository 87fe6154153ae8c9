"""Reading the operational sources with declared schemas.

Each source is a Parquet dataset ``<location>/<name>.parquet``. It is read with
its declared ``StructType``; before that, the dataset's own schema (taken from
the Parquet footers, no data scan) is compared with the declaration, and any
missing, extra or differently typed column is an error rather than a silent
cast or a column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.schemas import OPERATIONAL_TABLES, SOURCES


class SchemaMismatch(ValueError):
    """A source file does not have the declared columns and types."""


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for col, dtype in want.items():
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != dtype:
            problems.append(f"{col} is {have[col].simpleString()}, declared {dtype.simpleString()}")
    problems += [f"undeclared column {col}" for col in have if col not in want]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One source table read with its declared schema after checking the file's schema."""
    declared = schema or SOURCES[name]
    path = source_path(location, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Sources:
    """Lazily read, schema-checked source tables of one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.location, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        return self[name]


def source_profile(sources: Sources, tables=OPERATIONAL_TABLES) -> DataFrame:
    """One row per table: row count, declared column count and NULL cells over all columns.

    Each table is profiled by a single aggregate (one scan); the per-table rows
    are unioned, so the result has as many rows as tables.
    """
    parts = []
    for name in tables:
        df = sources[name]
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("long"))
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                nulls.cast("long").alias("null_cells"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
