"""Stored tables that streaming micro-batches merge into.

A table is split into parts.  A micro-batch rewrites only the parts that its
rows belong to, under ``v=<batch id>``, and then names the folder that holds
each part in a manifest.  Readers see what the last manifest names.  A batch
replayed after a failure starts from the last manifest before its own and
writes the same version again, so nothing is lost or merged twice.

Folders lie on shared storage and are handled through the Hadoop file system
API.  Parts that no later batch can need are removed by the run that wrote
them; older runs' leftovers stay for whoever looks after the storage.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 16


class StoredTable:
    """A table in ``folder`` whose rows are split by the whole number ``part``, modulo ``parts``.

    With ``gather`` the rows of a part move to one task, which writes one file.
    Tables whose parts grow large go without: tasks write the rows where the
    merge left them, so these move once less and no task holds a whole part.
    """

    def __init__(self, spark: SparkSession, folder: str, part: Column | None = None, parts: int = PARTS,
                 gather: bool = False):
        self.spark, self.folder, self.parts, self.gather = spark, folder.rstrip("/"), parts, gather
        self.part = None if part is None else F.pmod(part, F.lit(parts)).cast("int")
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self.written = set()  # folders of this run

    def _names(self, folder: str) -> list[str]:
        path = self.path(folder)
        return [s.getPath().getName() for s in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def versions(self) -> list[int]:
        return sorted(int(name[:-5]) for name in self._names(f"{self.folder}/_manifests") if name.endswith(".json"))

    def manifest(self, before: int | None = None) -> dict | None:
        """Schema and folder of each part, of the last version or the last below ``before``."""
        found = [v for v in self.versions() if before is None or v < before]
        if not found:
            return None
        text = self.spark.read.text(f"{self.folder}/_manifests/{found[-1]:012d}.json", wholetext=True)
        return json.loads(text.first()[0])

    def rows(self, manifest: dict, only: set[int] | None = None) -> DataFrame:
        """Rows of the parts in ``only``, or of all."""
        schema = StructType.fromJson(manifest["schema"])
        paths = [path for part, path in manifest["parts"].items() if only is None or int(part) in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{path}" for path in paths))

    def merge(self, rows: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame],
              start: DataFrame) -> set[int]:
        """Store ``combine(present rows, rows)`` for the parts that ``rows`` belong to, and return those parts.

        ``rows`` has the columns that ``part`` needs.  The table begins as ``start``.
        """
        before = self.manifest(before=version)
        known = before["parts"] if before else {}
        touched = set(range(self.parts))
        if before:
            if self.parts > 1:
                touched = self._touched(rows)
            start = self.rows(before, touched)
        merged = combine(start, rows)
        name = f"v={version:012d}"
        placed = merged.withColumn("__part", self.part)
        if self.gather:
            placed = placed.repartition(self.parts, "__part")
        placed.write.mode("overwrite").partitionBy("__part").parquet(f"{self.folder}/{name}")
        parts = {k: v for k, v in known.items() if int(k) not in touched}
        new = {n.partition("=")[2]: f"{name}/{n}" for n in self._names(f"{self.folder}/{name}") if "=" in n}
        self._commit(version, {"schema": merged.schema.jsonValue(), "parts": parts | new})
        self._clean(known, parts | new)
        self.written.update(new.values())
        return touched

    def _touched(self, rows: DataFrame) -> set[int]:
        """The parts that ``rows`` belong to.

        The first few rows of a large batch mostly show that these are all
        parts; only if not are all rows read for it.
        """
        some, part = 32 * self.parts, rows.select(self.part)
        first = part.head(some)
        touched = {r[0] for r in first}
        if len(first) < some or touched >= set(range(self.parts)):
            return touched
        return {r[0] for r in part.distinct().collect()}  # at most ``parts``

    def _commit(self, version: int, manifest: dict) -> None:
        folder = f"{self.folder}/_manifests"
        draft, final = self.path(f"{folder}/{version:012d}.draft"), self.path(f"{folder}/{version:012d}.json")
        out = self.fs.create(draft, True)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if self.fs.exists(final):  # a replayed batch names the same folders again
            self.fs.delete(final, False)
        self.fs.rename(draft, final)

    def _clean(self, before: dict, now: dict) -> None:
        """Remove this run's parts that neither the present version nor the one before it names."""
        for path in self.written - set(before.values()) - set(now.values()):
            self.fs.delete(self.path(f"{self.folder}/{path}"), True)
            self.written.discard(path)


def stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """The present rows of a stored table."""
    table = StoredTable(spark, folder)
    manifest = table.manifest()
    if manifest is None:
        raise RuntimeError(f"no committed version in {folder}")
    return table.rows(manifest)
