"""Versions of a set of tables that belong together, so that readers never mix two runs.

A run writes its tables into a folder of its own and then publishes all of them with one small file:

    <root>/runs/<run>/<table>       the tables of one run
    <root>/versions/0000000012      says which folder holds each table of version 12

Readers look up the newest version file and read what it names. A run that stops before it has
published leaves them on the last complete version, and an old version stays readable for as long as its files are kept.
Only one run should publish at a time; a second one that wants the same number is refused.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courierlake.sources.tables import all_copies


class VersionError(RuntimeError):
    """Raised for a version that does not exist or exists already."""


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    tables: Mapping[str, str]


class VersionedTables:
    """The versions below ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, number: int) -> str:
        return posixpath.join(self.root, "versions", f"{number:010d}")

    def new_run(self) -> str:
        """A folder for the tables of one run; nobody reads it before it is published."""
        return posixpath.join(self.root, "runs", uuid.uuid4().hex)

    def numbers(self) -> list[int]:
        """Published version numbers in order."""
        folder = self._path(posixpath.join(self.root, "versions"))
        if not self._fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(folder))
        return sorted(int(name) for name in names if name.isdigit())

    def version(self, number: int | None = None) -> Version:
        """What a version holds; the newest one by default."""
        if number is None:
            number = max(self.numbers(), default=0)
        file = self._path(self._file(number))
        if not self._fs.exists(file):
            raise VersionError(f"no version {number or ''} in {self.root}")
        stream = self._fs.open(file)
        try:
            content = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return Version(number, content["label"], content["tables"])

    def publish(self, tables: Mapping[str, str], label: str = "") -> Version:
        """Make written tables (their folders by name) the next version, all at once."""
        number = max(self.numbers(), default=0) + 1
        # Tables are named relative to the root, so that the whole folder can be copied elsewhere.
        inside = {name: posixpath.relpath(path, self.root) for name, path in tables.items()}
        draft = self._path(posixpath.join(self.root, "runs", f"{uuid.uuid4().hex}.version"))
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"label": label, "tables": inside}).encode()))
        finally:
            stream.close()
        # The complete file gets its final name in one step.
        target = self._path(self._file(number))
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise VersionError(f"version {number} was published by another run")
        return self.version(number)

    def read(self, table: str, number: int | None = None, counted: bool = False) -> DataFrame:
        """A table of the newest version, or of an older one.

        All rows of a counted table are returned, unless ``counted`` asks for it as stored.
        """
        stored = self.spark.read.parquet(posixpath.join(self.root, self.version(number).tables[table]))
        return stored if counted else all_copies(stored)
