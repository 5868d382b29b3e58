"""Tables that change together, and never halfway.

A store is a folder.  A job first writes rows to fresh sub-folders, which nobody
reads yet.  One small file then names the folders that make up every table from now
on.  It appears as a whole or not at all, so a job that stops at any moment leaves
the version before it complete, and readers of an older version keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightops.session import path_exists

# Table name to the folders that hold its rows.
Folders = dict[str, list[str]]


class TableStore:
    """Versioned Parquet tables under ``folder``, on any Hadoop file system whose
    rename is atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, *names: str) -> JavaObject:
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *names)))

    def _files(self) -> JavaObject:
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self) -> int:
        """Number of the newest version; 0 before the first.  A folder that holds
        anything but a store fails."""
        if not path_exists(self.spark, self.folder):
            return 0
        found = {f.getPath().getName() for f in self._files().listStatus(self._path())}
        if found - {"rows", "staged", "versions"}:
            raise ValueError(f"{self.folder} is no table store: it holds {', '.join(sorted(found))}")
        if "versions" not in found:
            return 0
        names = [f.getPath().getName() for f in self._files().listStatus(self._path("versions"))]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def folders(self, version: int | None = None) -> Folders:
        """What every table consists of in ``version``, by default the newest."""
        version = self.latest() if version is None else version
        if version == 0:
            return {}
        stream = self._files().open(self._path("versions", str(version)))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, schema: StructType, version: int | None = None) -> DataFrame:
        """``table`` in ``version``; without rows if that version lacks it."""
        found = self.folders(version).get(table)
        if not found:
            return self.spark.createDataFrame([], schema)
        # Folders may be partitioned differently, so each is read by itself.
        return reduce(DataFrame.unionAll, [
            self.spark.read.schema(schema).parquet(folder).select(*schema.names) for folder in found])

    def stage(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``rows`` to a fresh folder that no version names yet."""
        folder = f"{self.folder}/rows/{table}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def commit(self, changes: Mapping[str, Sequence[str]], after: int) -> int:
        """Publish version ``after + 1``: that of number ``after`` with the folders of the
        tables in ``changes`` replaced.  Fails if another job published it first."""
        jvm = self.spark.sparkContext._jvm
        version = self.folders(after) | {name: list(found) for name, found in changes.items()}
        staged = self._path("staged", uuid.uuid4().hex)
        stream = self._files().create(staged, False)
        stream.write(json.dumps(version, indent=1).encode())
        stream.close()
        self._files().mkdirs(self._path("versions"))
        options = self.spark.sparkContext._gateway.new_array(
            getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        (jvm.org.apache.hadoop.fs.FileContext
         .getFileContext(self._files().getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
         .rename(self._files().makeQualified(staged), self._files().makeQualified(
             self._path("versions", str(after + 1))), options))
        return after + 1
