"""Target tables on Parquet, with all-or-nothing appends and replaces.

A table is a folder. Each append is written to a staging folder and
committed by renaming it to ``delta-<seq>-<tag>``; a replace is committed as
``base-<seq>.<read>-<tag>``, where ``read`` is the last write that the new version
has seen. Readers take the newest committed base and the deltas it has not seen,
so they never see a partial write, a new version is only switched to once it is
fully written, and rows appended meanwhile stay. The ``tag`` names the run: a run that
restarts with the same tag finds its committed writes and skips them.

The same interface (``read``, ``append``, ``replace``) is offered for JDBC
targets in :mod:`pricefold.sources.jdbc`.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.sources.fs import FileSystem


@dataclass
class WriteResult:
    rows: int
    committed: bool
    skipped_as_done: bool = False


class ParquetTables:
    """Named Parquet tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType],
        attached: dict[str, str] | None = None,
        keep_replaced: int | None = None,
    ):
        """``attached`` maps a table to an existing Parquet path that serves as
        its first version, read in place and never written. ``keep_replaced``
        is how many replaced versions stay for those who still read them; older
        ones are deleted if this object wrote them. By default all stay."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.attached = dict(attached or {})
        self.fs = FileSystem(spark, self.root)
        self.keep_replaced = keep_replaced
        self._last_read: dict[str, int] = {}
        self._written: set[str] = set()
        self._replaced: dict[str, list[set[str]]] = {}

    # -- layout -----------------------------------------------------------
    def _dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[tuple[int, str, str, str]]:
        """Committed folders as (seq, kind, tag, name), oldest first."""
        out = []
        for name in self.fs.list_dirs(self._dir(table)):
            parts = name.split("-", 2)
            if len(parts) == 3 and parts[0] in ("base", "delta"):
                out.append((int(parts[1].partition(".")[0]), parts[0], parts[2], name))
        return sorted(out)

    def live_folders(self, table: str, exclude_tag: str | None = None, exclude_prefix: str | None = None) -> list[str]:
        """Paths that make up the table: the newest base and the deltas it has not seen.
        ``exclude_tag`` leaves out one run's writes, giving the table as it
        stood before that run; ``exclude_prefix`` leaves out every run whose
        tag starts with it."""
        versions = [
            v for v in self._versions(table)
            if v[2] != exclude_tag and not (exclude_prefix and v[2].startswith(exclude_prefix))
        ]
        bases = [name for _, kind, _, name in versions if kind == "base"]
        seen = int(bases[-1].split("-", 2)[1].partition(".")[2]) if bases else -1
        names = bases[-1:] + [name for seq, kind, _, name in versions if kind == "delta" and seq > seen]
        paths = [f"{self._dir(table)}/{name}" for name in names]
        if not bases and table in self.attached:
            paths.insert(0, self.attached[table])
        return paths

    def committed_tags(self, table: str) -> set[str]:
        return {tag for _, _, tag, _ in self._versions(table)}

    # -- reads ------------------------------------------------------------
    def read(self, table: str, exclude_tag: str | None = None, exclude_prefix: str | None = None) -> DataFrame:
        """The table as of now. The file list is fixed when this is called, so
        the DataFrame is a frozen copy that later appends do not change."""
        schema = self.schemas[table]
        self._last_read[table] = self._next_seq(table) - 1
        folders = self.live_folders(table, exclude_tag, exclude_prefix)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    # -- writes -----------------------------------------------------------
    def _next_seq(self, table: str) -> int:
        versions = self._versions(table)
        return versions[-1][0] + 1 if versions else 1

    def _write(self, table: str, df: DataFrame, kind: str, tag: str, keep_empty: bool) -> WriteResult:
        if tag in self.committed_tags(table):
            done = [n for _, _, t, n in self._versions(table) if t == tag][0]
            rows = self.spark.read.parquet(f"{self._dir(table)}/{done}").count()
            return WriteResult(rows=rows, committed=True, skipped_as_done=True)
        seen = max(0, self._last_read.get(table, self._next_seq(table) - 1))
        staging = f"{self._dir(table)}/_staging-{kind}-{tag}-{uuid.uuid4().hex}"
        observed = Observation(f"{table}-{kind}-{tag}")
        columns = [f.name for f in self.schemas[table].fields]
        df.select(*columns).observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(staging)
        rows = int(observed.get["rows"])
        if rows == 0 and not keep_empty:
            self.fs.delete(staging)
            return WriteResult(rows=0, committed=False)
        seen = f".{seen:08d}" if kind == "base" else ""
        live = set(self.live_folders(table))
        final = f"{self._dir(table)}/{kind}-{self._next_seq(table):08d}{seen}-{tag}"
        if not self.fs.rename(staging, final):
            raise RuntimeError(f"could not commit {staging} as {final}")
        self._written.add(final)
        if kind == "base":
            self._delete_old(table, live - set(self.live_folders(table)))
        return WriteResult(rows=rows, committed=True)

    def _delete_old(self, table: str, replaced: set[str]) -> None:
        """Delete what this object wrote for versions before the last ``keep_replaced``."""
        if self.keep_replaced is None:
            return
        versions = self._replaced.setdefault(table, [])
        versions.append(replaced & self._written)
        while len(versions) > self.keep_replaced:
            for folder in versions.pop(0):
                self.fs.delete(folder)
                self._written.discard(folder)

    def append(self, table: str, df: DataFrame, tag: str) -> WriteResult:
        """Append ``df``; an empty delta writes nothing. The row count is
        observed during the write, not by a second job."""
        return self._write(table, df, "delta", tag, keep_empty=False)

    def compact(self, table: str, tag: str, files: int | None = None) -> WriteResult:
        """Rewrite the table's base and deltas as one new base, so reads list
        one folder again after many appends. Readers keep the old folders
        until the new base is committed."""
        current = self.read(table)
        if files:
            current = current.repartition(files)
        return self.replace(table, current, tag)

    def replace(self, table: str, df: DataFrame, tag: str) -> WriteResult:
        """Write ``df`` as the table's new version, switched to only when complete.
        ``df`` may read the table itself: the old version's files stay in place.
        Rows that others append after this object's last ``read`` of the table stay too."""
        return self._write(table, df, "base", tag, keep_empty=True)


def frozen_copy(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back: a copy that later
    changes to the source (a database table, say) cannot alter."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
