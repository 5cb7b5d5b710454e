"""Versioned Parquet tables on shared storage.

``write`` puts each run's rows into a new version folder; a version becomes visible only
once Spark's job commit has written its ``_SUCCESS`` marker, and readers pick the newest
committed version. A rerun therefore replaces a table atomically, a failed run leaves the
previous version readable, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import lake_dir, new_run_id

VERSION_PREFIX = "v="
PART_PREFIX = "part="


def source_key(source_dir: str) -> str:
    """Stable short name of a source folder, so that tables kept for two folders never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


class TableStore:
    """Named, versioned tables under ``<lake>/<namespace>``."""

    def __init__(self, spark: SparkSession, namespace: str = "default", root: str | None = None):
        self.spark = spark
        self.root = (root or lake_dir(spark)).rstrip("/") + "/" + namespace

    # -- Hadoop file system access (works for local, HDFS and object stores alike)
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        return self._committed(name, VERSION_PREFIX)

    def parts(self, name: str) -> list[str]:
        """Committed appended parts of a table, oldest first."""
        return self._committed(name, PART_PREFIX)

    def part_keys(self, name: str) -> list[str]:
        """The ``part`` names under which rows were appended, in name order."""
        return [p.rsplit(f"/{PART_PREFIX}", 1)[-1].split("~")[0] for p in self.parts(name)]

    def read_part(self, name: str, part: str) -> DataFrame:
        """The rows appended under one ``part`` name."""
        return self.spark.read.parquet(next(p for p in self.parts(name) if f"/{PART_PREFIX}{part}~" in p))

    def read_parts(self, name: str, parts: Collection[str]) -> DataFrame:
        """The rows appended under any of some ``part`` names."""
        return self.spark.read.parquet(*[p for p, key in zip(self.parts(name), self.part_keys(name)) if key in parts])

    def _committed(self, name: str, prefix: str) -> list[str]:
        base = self.path(name)
        if not self._exists(base):
            return []
        fs, jpath = self._fs(base)
        found = []
        for status in fs.listStatus(jpath):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(prefix):
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    found.append(child.toString())
        return sorted(found)

    def latest_path(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    @staticmethod
    def _stamp(prefix: str) -> str:
        return f"{prefix}{int(time.time() * 1000):015d}-{new_run_id()}"

    def append(self, df: DataFrame, name: str, part: str | None = None, partition_by: Sequence[str] = ()) -> str:
        """Add rows to an append-only table as a new committed part; returns the part's path.
        With ``part`` given (e.g. a batch id) a part that is already committed is not written
        again, which makes replays idempotent."""
        if part is not None:
            done = [p for p in self.parts(name) if p.rsplit("/", 1)[-1].startswith(f"{PART_PREFIX}{part}~")]
            if done:
                return done[0]
            folder = f"{PART_PREFIX}{part}~{new_run_id()}"
        else:
            folder = self._stamp(PART_PREFIX)
        target = f"{self.path(name)}/{folder}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        return target

    def insert(self, df: DataFrame, name: str, schema: str, defaults: Mapping[str, Column] | None = None,
               part: str | None = None) -> str:
        """Append rows that list only some of the table's columns, matched by name in any order.

        A listed column keeps its values, nulls included; an omitted one takes its default, else
        null. An unknown or repeated column fails before anything is written."""
        fields = StructType.fromDDL(schema).fields
        unknown = set(df.columns) - {f.name for f in fields}
        if unknown or len(set(df.columns)) < len(df.columns):
            raise ValueError(f"table {name}: unknown or repeated columns in {df.columns}")
        values = {f.name: F.col(f.name) if f.name in df.columns else (defaults or {}).get(f.name, F.lit(None)) for f in fields}
        return self.append(df.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in fields]), name, part)

    def read_appended(self, name: str, schema: str | None = None, partitioned: bool = False) -> DataFrame:
        """All appended rows; ``partitioned`` for parts written with ``partition_by``."""
        found = self.parts(name)
        if not found:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed part under {self.root}")
            return self.spark.createDataFrame([], schema)
        if partitioned:
            return self.spark.read.option("basePath", self.path(name)).parquet(*found).drop(PART_PREFIX.removesuffix("="))
        return self.spark.read.parquet(*found)

    def replace_buckets(self, rows: DataFrame, name: str, buckets: Collection[int], part: str) -> None:
        """Replace some buckets of a keyed table; ``rows`` holds all rows of these and their ``bucket``.

        ``part`` names must sort in the order of the changes. Every bucket also gets a row of nulls, so
        that one without rows left still hides its older ones."""
        marks = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        self.append(rows.unionByName(marks, allowMissingColumns=True).repartition(len(buckets), "bucket"), name, part, ["bucket"])

    def read_buckets(self, name: str, schema: str, key: str, buckets: Collection[int] | None = None) -> DataFrame:
        """The current rows of a keyed table, or of some of its buckets only."""
        newest = {}
        for path in self.parts(name):
            fs, jpath = self._fs(path)
            newest |= {c.getName(): c.toString() for c in (status.getPath() for status in fs.listStatus(jpath))}
        found = [path for bucket, path in newest.items() if bucket.startswith("bucket=")
                 and (buckets is None or int(bucket.removeprefix("bucket=")) in buckets)]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*found).filter(F.col(key).isNotNull())

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
        """Write a new version of ``name`` and return it read back (which also cuts lineage)."""
        target = f"{self.path(name)}/{self._stamp(VERSION_PREFIX)}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return self.spark.read.format(fmt).load(target)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        latest = self.latest_path(name)
        if latest is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.format(fmt).load(latest)
