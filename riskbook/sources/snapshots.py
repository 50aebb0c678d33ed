"""Versioned output tables that can be updated in place and re-run safely.

Parquet files are immutable, so an update writes a new *version* of the
table next to the old ones and then commits it. A version folder holds one
Parquet dataset per part (``v=000042/<part>``) and a commit file written
last; readers take the newest committed version, so a job stopped half way
leaves the table as it was. The commit file lists the update tokens (batch
ids, delivery ids) applied so far, which makes an update idempotent: a
token already applied is skipped.

Nothing is ever deleted or overwritten, and only :meth:`SnapshotTable.publish`
moves files: a new version always takes a folder
number above every existing one, committed or not, and parts are written
with ``errorifexists``. Old versions stay until the table's owner removes
them. Besides whole-table parts, a version may carry *appended* parts (for
example the rows of one stream batch); the commit file keeps the list of
versions holding each appended part, and :meth:`SnapshotTable.read_appended`
reads their union.

A part that is updated key by key can be *bucketed*: its rows are dealt into
buckets by a hash of the first key. An update writes only the buckets that it
touches, and the commit file names the version that holds each of the others.

File listing and the commit file go through Hadoop's FileSystem API, so
the table may live on any file system the cluster can reach.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
COMMIT_FILE = "_commit.json"


class SnapshotTable:
    """A folder of committed versions; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- reading --------------------------------------------------------------
    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def _versions(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        versions = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                versions.append(int(name[2:]))
        return versions

    def latest(self) -> tuple[int, dict] | None:
        """(version, commit record) of the newest committed version, if any."""
        for version in sorted(self._versions(), reverse=True):
            commit = self._Path(f"{self._version_dir(version)}/{COMMIT_FILE}")
            if self._fs.exists(commit):
                return version, self._read_json(commit)
        return None

    def holds(self, name: str) -> bool:
        """Whether the folder has an entry of that name."""
        return self._fs.exists(self._Path(f"{self.path}/{name}"))

    def applied(self) -> list[str]:
        last = self.latest()
        return [] if last is None else list(last[1]["applied"])

    def read(self, part: str) -> DataFrame:
        last = self.latest()
        if last is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(f"{self._version_dir(last[0])}/{part}")

    def read_appended(self, part: str) -> DataFrame:
        """Union of the appended ``part`` over every committed version holding it."""
        last = self.latest()
        versions = [] if last is None else last[1].get("appended", {}).get(part, [])
        if not versions:
            raise FileNotFoundError(f"no committed rows of {part} in {self.path}")
        return self.spark.read.parquet(*[f"{self._version_dir(v)}/{part}" for v in versions])

    # -- buckets --------------------------------------------------------------
    def _bucketed(self, part: str) -> dict | None:
        last = self.latest()
        return None if last is None else last[1].get("buckets", {}).get(part)

    def bucket(self, part: str, key: str, buckets: int) -> Column:
        """The bucket of a row of ``part``; the first update fixes their number."""
        known = self._bucketed(part)
        return F.pmod(F.xxhash64(key), F.lit(known["count"] if known else buckets)).cast("int")

    def touched(self, part: str, rows: DataFrame, key: str, buckets: int) -> list[int]:
        """The buckets of ``part`` in which ``rows`` fall: at most as many numbers as there are buckets."""
        return [r[0] for r in rows.select(self.bucket(part, key, buckets)).distinct().collect()]

    def read_buckets(self, part: str, only: list[int] | None = None) -> DataFrame | None:
        """The rows of a bucketed part, or those in some buckets; None before the first update."""
        known = self._bucketed(part)
        return None if known is None else self.read_entry(part, known, only)

    def read_entry(self, part: str, known: dict, only: list[int] | None = None) -> DataFrame:
        """The rows behind an entry of :meth:`write_buckets`, committed or not."""
        wanted = set(known["held"]) if only is None else {str(b) for b in only} & set(known["held"])
        schema = StructType.fromJson(known["schema"])
        paths = [f"{self._version_dir(known['held'][b])}/{part}/{BUCKET}={b}" for b in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_buckets(self, version: int, part: str, df: DataFrame, touched: list[int], key: str, buckets: int) -> dict:
        """Write the new rows of the ``touched`` buckets; returns their entry for :meth:`finish`."""
        path, known = f"{self._version_dir(version)}/{part}", self._bucketed(part)
        (df.withColumn(BUCKET, self.bucket(part, key, buckets)).repartition(BUCKET)
         .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(path))]
        held = {b: v for b, v in (known["held"] if known else {}).items() if int(b) not in touched}
        held |= {name.split("=")[1]: version for name in names if name.startswith(f"{BUCKET}=")}
        return {"count": known["count"] if known else buckets, "held": held, "schema": json.loads(df.schema.json())}

    # -- writing --------------------------------------------------------------
    def begin(self) -> int:
        """Number of a new version folder, above every existing one."""
        return max(self._versions(), default=-1) + 1

    def write_part(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one part of an uncommitted version; returns it read back."""
        path = f"{self._version_dir(version)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def finish(self, version: int, parts: list[str], token: str,
               appended: list[str] = (), bucketed: dict[str, dict] | None = None) -> None:
        """Commit ``version``: its whole-table ``parts``, ``appended`` parts and ``bucketed`` parts (:meth:`write_buckets`)."""
        last = self.latest()
        record = {} if last is None else last[1]
        logs = {name: list(vs) for name, vs in record.get("appended", {}).items()}
        for name in appended:
            logs.setdefault(name, []).append(version)
        new = {"version": version, "applied": list(record.get("applied", [])) + [token],
               "parts": sorted(parts), "appended": logs,
               "buckets": record.get("buckets", {}) | (bucketed or {})}
        self._write_json(self._Path(f"{self._version_dir(version)}/{COMMIT_FILE}"), new)

    def commit(self, parts: dict[str, DataFrame], token: str,
               appended: dict[str, DataFrame] | None = None) -> bool:
        """Write ``parts`` (and ``appended`` parts) as a new version applying ``token``.

        Returns False (and writes nothing) when ``token`` was already applied.
        """
        if token in self.applied():
            return False
        appended = appended or {}
        version = self.begin()
        for name, df in {**parts, **appended}.items():
            self.write_part(version, name, df)
        self.finish(version, list(parts), token, list(appended))
        return True

    def publish(self, part: str, folder: str) -> None:
        """Move the files of the newest version's ``part`` into ``folder``, on the same file system.

        After a stop half way, another call moves the rest.
        """
        for status in self._fs.listStatus(self._Path(f"{self._version_dir(self.latest()[0])}/{part}")):
            path = status.getPath()
            if path.getName().startswith("part-") and not self._fs.rename(path, self._Path(folder, path.getName())):
                raise OSError(f"could not move {path.toString()}")

    def _read_json(self, path) -> dict:
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _write_json(self, path, record: dict) -> None:
        tmp = self._Path(path.toString() + ".tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, path):
            raise OSError(f"could not commit {path.toString()}")
