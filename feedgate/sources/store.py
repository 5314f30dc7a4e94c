"""Tables that change together, one published version after another.

A version names the Parquet files of every table. The next one shares all
files that it does not replace, so a small change to a large table writes only
what it touches. New files are written first; then the version's list is
written beside its place and moved there, which publishes the change to all
tables at once. Readers see a complete version or the one before it, earlier
versions stay readable, and a job that was stopped has changed nothing. One job
at a time may write to a store.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.sources.staging import hadoop_path


@dataclass(frozen=True)
class Files:
    """The data files of one table and its columns; files may lack columns that came later, which are then null."""

    schema: StructType
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Version:
    """A version's number from 1, its tables, and what its writer noted to go on from."""

    number: int = 0
    tables: dict[str, Files] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableStore:
    """The published versions under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """The numbers of all published versions in order."""
        path, fs = hadoop_path(self.spark, f"{self.root}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def version(self, number: int | None = None) -> Version:
        """One version, by default the newest; before the first there is an empty version 0."""
        number = max(self.versions(), default=0) if number is None else number
        if not number:
            return Version()
        path, fs = hadoop_path(self.spark, self._place(number))
        stream = fs.open(path)
        try:
            content = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        tables = {name: Files(StructType.fromJson(t["schema"]), tuple(t["files"])) for name, t in content["tables"].items()}
        return Version(number, tables, content["notes"])

    def read(self, table: str, number: int | None = None) -> DataFrame | None:
        """A table as one version has it, or None if that version has no such table."""
        files = self.version(number).tables.get(table)
        return None if files is None else self.open(files)

    def open(self, files: Files) -> DataFrame:
        """The rows of some files of a table."""
        return self.spark.read.schema(files.schema).parquet(*files.paths) if files.paths else self.spark.createDataFrame([], files.schema)

    def write(self, df: DataFrame, table: str) -> Files:
        """Write new files for ``table``; no reader sees them before a version names them."""
        folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        path, fs = hadoop_path(self.spark, folder)
        found = [s.getPath() for s in fs.listStatus(path)]
        return Files(df.schema, tuple(sorted(p.toString() for p in found if not p.getName().startswith(("_", ".")))))

    def publish(self, tables: dict[str, Files], notes: dict | None = None) -> Version:
        """Publish the next version: ``tables`` in their new state, all others as they were."""
        before = self.version()
        version = Version(before.number + 1, before.tables | tables, before.notes | (notes or {}))
        content = {"tables": {n: {"schema": f.schema.jsonValue(), "files": f.paths} for n, f in version.tables.items()}, "notes": version.notes}
        aside, fs = hadoop_path(self.spark, f"{self.root}/versions/{uuid.uuid4().hex}.new")
        stream = fs.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        place, _ = hadoop_path(self.spark, self._place(version.number))
        if fs.exists(place) or not fs.rename(aside, place):
            raise RuntimeError(f"version {version.number} of {self.root} was published by another job")
        return version

    def _place(self, number: int) -> str:
        return f"{self.root}/versions/{number:09d}.json"


def files_of(df: DataFrame) -> Files:
    """The files of a Parquet table that lies elsewhere, to be taken over as they are."""
    return Files(df.schema, tuple(unquote(p) for p in df.inputFiles()))


def extend(files: Files | None, more: Files) -> Files:
    """Both files' rows as one table with the columns of ``more``."""
    return Files(more.schema, (files.paths if files else ()) + more.paths)


def with_file(rows: DataFrame) -> DataFrame:
    """``rows`` of :meth:`TableStore.open` with the file that each comes from."""
    return rows.select("*", F.col("_metadata.file_path").alias("__file"))


def split_touched(files: Files, hits: DataFrame) -> tuple[Files, Files]:
    """``files`` as those that any row of ``hits`` comes from (see :func:`with_file`), and the others.

    What reaches the driver is a list of files, not of rows.
    """
    plain = lambda path: re.sub(r"^(\w+:)/+", r"\1/", unquote(path))
    hit = {plain(r[0]) for r in hits.select("__file").distinct().collect()}
    part = lambda wanted: Files(files.schema, tuple(p for p in files.paths if (plain(p) in hit) == wanted))
    return part(True), part(False)
