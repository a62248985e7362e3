"""A folder of named Parquet tables with atomic replacement.

Each write of a table goes to a new version folder ``<root>/<name>/v=<n>``.
Spark's commit protocol writes ``_SUCCESS`` only when the whole job has
committed, and readers take the newest version that has it, so a reader sees
either the old table or the complete new one, never a half-written mix. This
is how tables are "replaced" without a transactional table format; a table
can be rebuilt from its own previous version, which plain Parquet overwrite
forbids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def clustered(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows on ``cluster_by`` so each written file covers a
    narrow, disjoint range and Parquet min/max statistics let filters skip files."""
    return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so any shared storage works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed_versions(self, name: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        versions = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v="):
                marker = status.getPath().toString() + "/_SUCCESS"
                mfs, mp = self._fs_path(marker)
                if mfs.exists(mp):
                    versions.append(int(leaf[2:]))
        return sorted(versions)

    def _all_versions(self, name: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        return sorted(
            int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("v=")
        )

    # -- public API --
    def exists(self, name: str) -> bool:
        return bool(self._committed_versions(name))

    def versions(self, name: str) -> list[int]:
        """Numbers of all complete versions of ``name``, oldest first."""
        return self._committed_versions(name)

    def location(self, name: str) -> str:
        versions = self._committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.root}/{name}/v={versions[-1]:06d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The newest version of ``name``, or the given one."""
        return self.spark.read.parquet(f"{self.root}/{name}/v={version:06d}" if version else self.location(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        comment: str | None = None,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return a read of the new version.

        ``comment`` is stored with the version in ``_table.json`` (name,
        comment and column types); Parquet readers skip files starting with ``_``.

        ``cluster_by`` range-partitions and sorts the rows on those columns, so
        each file covers a narrow, disjoint range and Parquet min/max statistics
        let filters on them skip files.
        """
        taken = self._all_versions(name)
        version = (taken[-1] + 1) if taken else 1
        path = f"{self.root}/{name}/v={version:06d}"
        if cluster_by:
            df = clustered(df, cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if comment is not None:
            self._write_text(f"{path}/_table.json", json.dumps({
                "name": name, "comment": comment,
                "columns": [[f.name, f.dataType.simpleString()] for f in df.schema.fields],
            }))
        return self.spark.read.parquet(path)

    def comment(self, name: str) -> str | None:
        """The comment stored with the newest version of ``name``, if any."""
        fs, p = self._fs_path(f"{self.location(name)}/_table.json")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text).get("comment")

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` as a new part of table ``name``'s newest version folder."""
        path = self.location(name) if self.exists(name) else f"{self.root}/{name}/v={1:06d}"
        df.write.mode("append").parquet(path)
