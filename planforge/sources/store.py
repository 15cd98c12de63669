"""Parquet tables kept in a shared folder, replaced through run-unique stages.

Plain Parquet has no row-level UPDATE, DELETE or MERGE, and overwriting a path
that the same plan reads destroys it.  A change is therefore computed as new
content, written in full to a stage, and swapped in with renames:

* ``replace`` swaps the whole table folder;
* ``replace_partitions`` swaps only the partition folders (``col=value``) that
  the new content holds, so a change touching a few partitions rewrites only
  those.

Stages live under ``<root>/_staging/<table>-<run>/new``; Spark ignores folders
starting with ``_`` when it lists a table.  A swap moves the live folder to
``.../old`` and the complete stage into place.  Between two renames, readers
find the complete stage (``_SUCCESS``) and read what has not been moved yet
from there, so they see the old content or the new one, never a mix.  Readers
never move anything.  If a run stops between two renames, the next replacement
finishes the swap first, for all partitions that it holds, and puts older
stages aside.  A table has one writer at a time.  A read that is still going on when its files
are moved away fails and can be repeated.  Re-running a change that is a pure
function of its inputs (as every job here is) converges to the same content.

A store deletes only folders it wrote itself: its stages, and replaced
versions that the same store object wrote earlier.  A replaced version
written by anyone else is moved to ``<root>/_retired/`` and kept there; its
owner may delete that folder whenever no job runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGING = "_staging"
RETIRED = "_retired"


class TableStore:
    """Named Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: set[str] = set()  # live folders this store wrote

    # -- paths -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _escape(name: str) -> str:
        return name.replace("/", "__")

    def _p(self, path: str):
        return self._Path(path)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path)))

    def _stages(self, name: str) -> list[str]:
        prefix = f"{self._escape(name)}-"
        base = f"{self.root}/{STAGING}"
        return [f"{base}/{c}" for c in self._children(base) if c.startswith(prefix)]

    def _drop_old(self, old: str, live: str, stage: str) -> None:
        """Delete a replaced version if this store wrote it, else keep it."""
        if live in self._written:
            self._fs.delete(self._p(old), True)
        else:
            rel = live[len(self.root) + 1:].replace("/", "__")
            self._move(old, f"{self.root}/{RETIRED}/{stage.rsplit('/', 1)[1]}/{rel}")

    def _move(self, src: str, dst: str) -> None:
        parent = dst.rsplit("/", 1)[0]
        self._fs.mkdirs(self._p(parent))
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise IOError(f"could not move {src} to {dst}")

    # -- recovery --------------------------------------------------------
    def _complete_stages(self, name: str) -> list[str]:
        """Wholly written stages, the newest first; of others the live content stays current."""
        return [stage for stage in reversed(self._stages(name)) if self._exists(f"{stage}/new/_SUCCESS")]

    def _recover(self, name: str, own: str) -> None:
        """Finish swaps of ``name`` that stopped half way, before the stage ``own`` is swapped in."""
        live = self.path(name)
        for stage in self._complete_stages(name):
            new = f"{stage}/new"
            if stage >= own:
                continue
            if self._exists(f"{stage}/_PARTITIONED"):
                for part in self._children(new):
                    if "=" in part:  # the swap is finished whole, whichever rename came last
                        if self._exists(f"{live}/{part}"):
                            self._move(f"{live}/{part}", f"{stage}/old/{part}")
                        self._move(f"{new}/{part}", f"{live}/{part}")
            elif not self._exists(live):
                self._move(new, live)
        if not self._exists(live):
            for stage in reversed(self._stages(name)):
                if self._exists(f"{stage}/old"):
                    self._move(f"{stage}/old", live)
                    break

    def _retire_stages(self, name: str, before: str) -> None:
        """Put unfinished stages older than ``before`` aside, so that they never come back."""
        for stage in self._stages(name):
            if stage < before:
                self._move(stage, f"{self.root}/{RETIRED}/{stage.rsplit('/', 1)[1]}/stage")

    # -- reads -----------------------------------------------------------
    def _current(self, name: str) -> tuple[str | None, str | None]:
        """The folder of the table's content, and that of newer partitions which are still to be swapped in."""
        live = self.path(name)
        stages = self._complete_stages(name)
        newer = next((f"{s}/new" for s in stages if self._exists(f"{s}/_PARTITIONED") and self._parts(f"{s}/new")), None)
        if self._exists(live):
            return live, newer
        whole = [f"{s}/new" for s in stages if not self._exists(f"{s}/_PARTITIONED")]
        aside = [f"{s}/old" for s in reversed(self._stages(name)) if self._exists(f"{s}/old")]
        return next(iter(whole + aside), None), newer

    def _parts(self, folder: str) -> list[str]:
        return [c for c in self._children(folder) if "=" in c]

    def exists(self, name: str) -> bool:
        return any(self._current(name))

    def read(self, name: str) -> DataFrame:
        current, newer = self._current(name)
        if newer is None:
            return self.spark.read.parquet(current or self.path(name))
        found = self.spark.read.parquet(newer)
        if kept := [part for part in self._parts(current or newer) if part not in self._parts(newer)]:
            old = self.spark.read.option("basePath", current).parquet(*[f"{current}/{part}" for part in kept])
            column = kept[0].split("=")[0]
            if old.schema[column].dataType != found.schema[column].dataType:  # read off the folders' names
                old, found = (df.withColumn(column, df[column].cast("string")) for df in (old, found))
            found = old.unionByName(found, allowMissingColumns=True)
        return found

    def partitions(self, name: str) -> list[str]:
        """The partition folder names (``col=value``) of a partitioned table."""
        return sorted({part for folder in self._current(name) if folder for part in self._parts(folder)})

    # -- writes ----------------------------------------------------------
    def _new_stage(self, name: str) -> str:
        # Time-ordered run ids: recovery prefers the newest complete stage.
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self.root}/{STAGING}/{self._escape(name)}-{run}"

    def replace_table_partitioned(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Replace table ``name`` whole with ``df`` written partitioned by ``column``."""
        return self.replace(name, df, partition_by=column)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return it read back.

        ``df`` may read the table it replaces: the stage is written in full
        before the live folder is touched, and a failed write leaves it as
        it was.
        """
        stage = self._new_stage(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{stage}/new")
        self._recover(name, stage)
        live = self.path(name)
        if self._exists(live):
            self._move(live, f"{stage}/old")
        self._move(f"{stage}/new", live)
        if self._exists(f"{stage}/old"):
            self._drop_old(f"{stage}/old", live, stage)
        self._written.add(live)
        self._retire_stages(name, stage)
        self._fs.delete(self._p(stage), True)  # the stage is this run's own folder
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> list[str]:
        """Replace only the partitions of ``name`` (by ``column``) that ``df`` holds.

        Partitions that ``df`` lacks stay as they are.  Each partition folder
        is swapped on its own after the whole stage is written.  Returns the
        partition folder names written.
        """
        stage = self._new_stage(name)
        self._fs.mkdirs(self._p(stage))
        self._fs.create(self._p(f"{stage}/_PARTITIONED")).close()
        df.write.mode("overwrite").partitionBy(column).parquet(f"{stage}/new")
        self._recover(name, stage)
        live = self.path(name)
        parts = self._parts(f"{stage}/new")
        for part in parts:
            target = f"{live}/{part}"
            had = self._exists(target)
            if had:
                self._move(target, f"{stage}/old/{part}")
            self._move(f"{stage}/new/{part}", target)
            if had:
                self._drop_old(f"{stage}/old/{part}", target, stage)
            self._written.add(target)
        self._fs.mkdirs(self._p(live))
        self._fs.delete(self._p(stage), True)  # the stage is this run's own folder
        return parts
