"""Tables in key buckets that change together, one commit per run.

The rows of a table are dealt to a fixed number of buckets by a hash of its key. A run writes only the
buckets that its input touches, into folders of its own; all other files stay as they are. One small
file per commit then lists the current folders of every table, so readers see all tables before the
run or all tables after it. A run that fails leaves nothing behind that a reader would find, and the
latest run can be taken back by making the listing before it current again.

Folders are ``<root>/<table>/part=<run>-<random>/bucket=<n>``, plain Parquet that any reader can open.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A task that writes to fewer folders than this keeps a file open for each; else Spark sorts the task's rows by folder.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_open_files_lock = threading.Lock()


class BucketedTables:
    """Tables below ``root``. Choose ``buckets`` so that one bucket of the largest table is a few files."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _files(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def names(self, folder: str) -> list[str]:
        """Names of the entries of a folder below the root, none if it does not exist."""
        files, path = self._files(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def commits(self) -> list[int]:
        return [int(name[:-5]) for name in self.names("_commits") if name[:-5].isdigit() and name.endswith(".json")]

    def listing(self, commit: int | None = None) -> dict:
        """What a commit made current: its run, the folders and schema of each table, and stored values."""
        commits = self.commits()
        if not commits:
            return {"run": 0, "before": None, "buckets": self.buckets, "tables": {}, "values": {}}
        files, path = self._files(f"{self.root}/_commits/{commit or commits[-1]:06d}.json")
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def put_listing(self, listing: dict, commit: int) -> None:
        """Make ``listing`` current. Fails if another run has committed in the meantime."""
        target = f"{self.root}/_commits/{commit:06d}.json"
        files, draft = self._files(f"{target}.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(listing).encode()))
        finally:
            stream.close()
        _, path = self._files(target)
        if files.exists(path) or not files.rename(draft, path):
            raise RuntimeError(f"commit {commit} of {self.root} exists already: another run finished first")

    def paths(self, table: str, listing: dict | None = None, buckets: Iterable[int] | None = None) -> list[tuple[str, int, str]]:
        """Current folders of a table, each as part, bucket and path."""
        parts = (listing or self.listing())["tables"][table]["parts"]
        wanted = parts if buckets is None else [str(b) for b in sorted(buckets) if str(b) in parts]
        return [(p, int(b), f"{self.root}/{table}/part={p}/bucket={b}") for b in wanted for p in parts[b]]

    def read(self, table: str, listing: dict | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        listing = listing or self.listing()
        schema = T.StructType.fromJson(listing["tables"][table]["schema"])
        found = [path for _, _, path in self.paths(table, listing, buckets)]
        if found:
            return self.spark.read.schema(schema).parquet(*found)
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def begin(self) -> Run:
        return Run(self)

    def take_back(self) -> int:
        """Undo the latest run in all tables and stored values at once; returns the run that is current now."""
        listing, commit = self.listing(), self.commits()[-1:]
        if not commit or not listing["before"]:
            raise ValueError("there is no run to take back")
        earlier = self.listing(listing["before"])
        self.put_listing(earlier, commit[0] + 1)
        return earlier["run"]

    def unused_parts(self) -> list[str]:
        """Folders that neither the current state nor the one before it needs; a retention job may remove them."""
        current = self.listing()
        states = [current] + ([self.listing(current["before"])] if current["before"] else [])
        used = {(t, p) for s in states for t, x in s["tables"].items() for ps in x["parts"].values() for p in ps}
        tables = [t for t in self.names("") if not t.startswith(("_", "."))]
        return [f"{self.root}/{t}/{p}" for t in tables for p in self.names(t) if (t, p.removeprefix("part=")) not in used]


class Run:
    """Writes that become visible together with ``commit``."""

    def __init__(self, tables: BucketedTables):
        commits = tables.commits()
        self.tables = tables
        self.before = tables.listing()
        self.listing = json.loads(json.dumps(self.before))
        self.listing.update(run=self.before["run"] + 1, before=commits[-1] if commits else None)
        self.commit_no = (commits[-1] if commits else 0) + 1
        self.part = f"{self.commit_no:06d}-{uuid.uuid4().hex[:8]}"

    @property
    def number(self) -> int:
        return self.listing["run"]

    def bucket(self, *key: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.listing["buckets"])).cast("int")

    def exists(self, table: str) -> bool:
        return table in self.listing["tables"]

    def write(self, table: str, rows: DataFrame, bucket: Column, replace: Iterable[int] = ()) -> set[int]:
        """Write ``rows`` by ``bucket``; returns the buckets that got rows.

        Buckets in ``replace`` then hold only these rows, the others gain them. Spark joins small
        buckets into one task and splits large ones, so a frequent key does not end in one task.
        """
        return self._write(table, rows, rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), replace)

    def write_bucket(self, table: str, rows: DataFrame, bucket: int, replace: bool = False) -> set[int]:
        """Write ``rows``, all of one bucket, from the tasks that hold them: nothing is shuffled or sorted for it."""
        part, rows = self._new_part(), rows.drop("bucket")
        folder = f"{self.tables.root}/{table}/part={part}/bucket={bucket}"
        rows.write.parquet(folder)
        empty = self.tables.spark.read.schema(rows.schema).parquet(folder).isEmpty()
        return self._list(table, rows, part, set() if empty else {bucket}, [bucket] if replace else [])

    def write_in_place(self, table: str, rows: DataFrame, bucket: Column) -> set[int]:
        """Add ``rows`` by ``bucket`` without a shuffle or a sort: each task fills a file for every bucket it holds rows of."""
        conf = self.tables.spark.conf
        with _open_files_lock:
            before = conf.get(OPEN_FILES)
            conf.set(OPEN_FILES, self.listing["buckets"] + 1)
            try:
                return self._write(table, rows, rows.withColumn("bucket", bucket), [])
            finally:
                conf.set(OPEN_FILES, before)

    def fills_files(self, table: str, least: int = 2**18) -> bool:
        """Whether what this run has written to ``table`` gives files of ``least`` bytes or more if every core writes one for each bucket."""
        new = {path.rpartition("/")[0] for p, _, path in self.tables.paths(table, self.listing) if p.startswith(self.part)}
        return self._bytes(new) >= least * self.listing["buckets"] * self.tables.spark.sparkContext.defaultParallelism

    def is_small(self, table: str, bucket: int, most: int = 2**24) -> bool:
        """Whether the files of one bucket have ``most`` bytes or fewer, so that every task can hold its rows."""
        return self._bytes(path for _, _, path in self.tables.paths(table, self.listing, [bucket])) <= most

    def _bytes(self, folders: Iterable[str]) -> int:
        return sum(files.getContentSummary(path).getLength() for files, path in map(self.tables._files, folders))

    def _new_part(self) -> str:
        return f"{self.part}-{uuid.uuid4().hex[:4]}"

    def _write(self, table: str, rows: DataFrame, dealt: DataFrame, replace: Iterable[int]) -> set[int]:
        part = self._new_part()
        dealt.write.partitionBy("bucket").parquet(f"{self.tables.root}/{table}/part={part}")
        written = {int(n[7:]) for n in self.tables.names(f"{table}/part={part}") if n.startswith("bucket=") and n[7:].isdigit()}
        return self._list(table, rows.drop("bucket"), part, written, replace)

    def _list(self, table: str, rows: DataFrame, part: str, written: set[int], replace: Iterable[int]) -> set[int]:
        known = self.listing["tables"].setdefault(table, {"parts": {}})
        known["schema"] = json.loads(rows.schema.json())
        for b in replace:
            known["parts"].pop(str(b), None)
        for b in written:
            known["parts"].setdefault(str(b), []).append(part)
        return written

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table with what this run has written to it."""
        return self.tables.read(table, self.listing, buckets)

    def read_before(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table as the run found it; no rows if it is new."""
        known = self.before["tables"].get(table, {"parts": {}})
        listing = {"tables": {table: {"parts": known["parts"], "schema": self.listing["tables"][table]["schema"]}}}
        return self.tables.read(table, listing, buckets)

    def read_new(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Only the rows that this run has written to the table."""
        known = self.listing["tables"][table]
        parts = {b: [p for p in ps if p.startswith(self.part)] for b, ps in known["parts"].items()}
        return self.tables.read(table, {"tables": {table: {"parts": parts, "schema": known["schema"]}}}, buckets)

    def join_parts(self, most: int = 32) -> None:
        """Rewrite buckets that have gathered more than ``most`` parts, so that daily runs don't leave ever more small files.

        Call it last in a run: ``read_new`` can't tell these rows from new ones.
        """
        for table, known in self.listing["tables"].items():
            crowded = [int(b) for b, parts in known["parts"].items() if len(parts) > most]
            if crowded:
                paths = [path for _, _, path in self.tables.paths(table, self.listing, crowded)]
                rows = self.tables.spark.read.option("basePath", f"{self.tables.root}/{table}").parquet(*paths).drop("part")
                self.write(table, rows, F.col("bucket"), replace=crowded)

    def commit(self) -> int:
        self.tables.put_listing(self.listing, self.commit_no)
        return self.number
