"""A folder of table versions, one per micro-batch, for restart-safe results.

Micro-batch `k` writes version `k` (overwriting a partial one). Replaying it
after a failure gives the same version, so a sink built on it is exactly-once. A version is complete when its `_SUCCESS`
marker exists. Versions written by one run are removed by that run once two
newer ones are complete; versions of earlier runs are left to the owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, path, _ = _fs(spark, path)
    return fs.exists(path)


def delete(spark: SparkSession, folder: str) -> None:
    fs, path, _ = _fs(spark, folder)
    fs.delete(path, True)


class VersionedTable:
    """Versions of one table under `root`, named `v=<batch id>`."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Ids of the complete versions, ascending."""
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than `before` if given), or None."""
        ids = [v for v in self.versions(spark) if before is None or v < before]
        return spark.read.parquet(self.path(ids[-1])) if ids else None

    def write(self, df: DataFrame, version: int) -> None:
        """Write version `version`, then drop versions this object wrote that no
        replay can need any more (all but the two newest)."""
        df.write.mode("overwrite").parquet(self.path(version))
        if version not in self._written:
            self._written.append(version)
        self._written.sort()
        while len(self._written) > 2:
            delete(df.sparkSession, self.path(self._written.pop(0)))
