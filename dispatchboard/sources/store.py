"""Versioned board store.

Each refresh tick leaves one board version, numbered by tick id.  A write
covers a run of consecutive versions and goes to its own segment folder::

    <root>/seg-<first>-<last>-<token>/part-*.parquet
    <root>/seg-<first>-<last>-<token>/_SUCCESS

A segment stores every board row once, with the range of versions
``from_version..to_version`` it belongs to, so a run of versions costs the
size of its distinct rows rather than one full copy per tick; version ``v``
is the rows whose range holds ``v`` (a row repeated on the board is stored
repeatedly).  A segment counts only once its ``_SUCCESS`` marker exists,
which the job commit writes after every file is in place; a segment left
without one (a crash during the write) is never read and never removed.
The board being read is never overwritten, so a failed cycle leaves the
previous version readable.  Keys that a cycle refused lie in a quarantine folder
under the name of its segment, and count only if the segment does: a cycle that
is tried again reports them once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dispatchboard.session import complete_folders, remove_own_folder
from dispatchboard.sources.schemas import BOARD, BOARD_COLUMNS, CONFLICTS

_SWITCH = "name string, counts boolean"

SEGMENT = StructType(BOARD.fields + [StructField("from_version", LongType(), True),
                                     StructField("to_version", LongType(), True)])


@dataclass(frozen=True)
class Segment:
    first: int
    last: int
    path: str
    committed_at: datetime | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def token(self) -> str:
        """What the segment has in common with those written anew from it."""
        return self.name.split("-")[3].split(".")[0]


class BoardStore:
    """Board versions below ``root``, starting from ``base`` (the stored board)."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._written: set[str] = set()
        self._refused: dict[str, str] = {}

    # -- file system ---------------------------------------------------------
    def _committed(self) -> dict[str, datetime]:
        return complete_folders(self.spark, self.root)

    def _switches(self, committed: dict[str, datetime]) -> dict[str, bool]:
        """Whether each folder that was ever switched counts."""
        tables = sorted(name for name in committed if name.startswith("switch-"))
        if not tables:
            return {}
        return {row.name: row.counts for row in self.spark.read.schema(_SWITCH).parquet(f"{self.root}/{tables[-1]}").collect()}

    def segments(self) -> list[Segment]:
        """Complete segments that count, ordered by their first version."""
        committed, found = self._committed(), []
        switched = self._switches(committed)
        for name, at in committed.items():
            kind, *parts = name.split("-")
            if len(parts) == 3 and kind in ("seg", "new") and switched.get(name, kind == "seg"):
                found.append(Segment(int(parts[0]), int(parts[1]), f"{self.root}/{name}", at))
        return sorted(found, key=lambda s: (s.first, s.path))

    # -- reading -------------------------------------------------------------
    def latest_version(self) -> int | None:
        segs = self.segments()
        return max(s.last for s in segs) if segs else None

    def newest(self) -> tuple[str, int]:
        """Folder and number of the newest complete version."""
        if not (found := self.segments()):
            raise KeyError("store holds no complete version")
        segment = max(found, key=lambda s: s.last)
        return segment.path, segment.last

    def _read_segment(self, seg: Segment) -> DataFrame:
        return self.spark.read.schema(SEGMENT).parquet(seg.path)

    def version_in(self, seg: Segment, version: int) -> DataFrame:
        """One board from a segment, also from one that does not count yet."""
        v = F.lit(version)
        return (self._read_segment(seg)
                .filter((F.col("from_version") <= v) & (F.col("to_version") >= v))
                .select(*BOARD_COLUMNS))

    def read_version(self, version: int) -> DataFrame:
        for seg in self.segments():
            if seg.first <= version <= seg.last:
                return self.version_in(seg, version)
        raise KeyError(f"no complete board version {version}")

    def read_ranges(self, segments: list[Segment] | None = None) -> DataFrame:
        """All complete versions: each row with the range of versions that hold it."""
        paths = [s.path for s in (self.segments() if segments is None else segments)]
        return (self.spark.read.schema(SEGMENT).parquet(*paths) if paths
                else self.spark.createDataFrame([], SEGMENT))

    def read_latest(self) -> DataFrame:
        """Newest complete version, or the starting board when there is none."""
        latest = self.latest_version()
        if latest is None:
            if self.base is None:
                raise KeyError("store holds no complete version and no starting board")
            return self.base
        return self.read_version(latest)

    def read_refused(self, quarantine: str) -> DataFrame:
        """Refused keys of all complete versions, with the tick that refused them."""
        segments, complete = self.segments(), complete_folders(self.spark, quarantine)
        held = [f"{quarantine}/{s.token}" for s in segments if s.token in complete]
        if not held:
            return self.spark.createDataFrame([], CONFLICTS)
        return self.spark.read.schema(CONFLICTS).parquet(*held).filter(F.col("tick_id") >= segments[0].first)

    # -- writing -------------------------------------------------------------
    def write(self, rows: DataFrame, first: int, last: int, refused: DataFrame | None = None,
              quarantine: str | None = None) -> Segment:
        """Write versions ``first..last`` as one segment in one job.

        ``rows`` holds the board columns plus ``from_version`` and
        ``to_version``; ``refused`` goes to ``quarantine`` first, when given.
        Returns the segment once committed.
        """
        token = uuid.uuid4().hex[:10]
        if refused is not None and quarantine is not None:
            refused.write.parquet(f"{quarantine}/{token}")
            self._refused[token] = f"{quarantine}/{token}"
        return self._write_segment(rows, first, last, f"seg-{first:06d}-{last:06d}-{token}")

    def _write_segment(self, rows: DataFrame, first: int, last: int, name: str) -> Segment:
        path = f"{self.root}/{name}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in SEGMENT.fields]) \
            .write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return Segment(first, last, path)

    def write_board(self, board: DataFrame, version: int, refused: DataFrame | None = None,
                    quarantine: str | None = None) -> Segment:
        """Write one board as version ``version``."""
        v = F.lit(version).cast("bigint")
        return self.write(board.select(*BOARD_COLUMNS, v.alias("from_version"),
                                       v.alias("to_version")), version, version, refused, quarantine)

    # -- writing anew --------------------------------------------------------
    def rewrite(self, segment: Segment, rows: DataFrame, first: int | None = None) -> Segment:
        """Write a segment's versions from ``first`` on anew; they count after :meth:`switch`."""
        first = segment.first if first is None else first
        name = f"new-{first:06d}-{segment.last:06d}-{segment.token}.{uuid.uuid4().hex[:10]}"
        return self._write_segment(rows, first, segment.last, name)

    def switch(self, old: list[Segment], new: list[Segment], before_removal: Callable[[], None] | None = None) -> list[str]:
        """Let ``new`` segments take the place of ``old`` ones, in one step.

        Folders that this store object wrote are then removed, after
        ``before_removal``, where a published name can leave them.  Those of earlier runs no longer count, but stay; their
        paths are returned, for whoever owns the storage to delete.
        """
        committed = self._committed()
        counts = self._switches(committed) | {s.name: False for s in old} | {s.name: True for s in new}
        table = f"{self.root}/switch-{datetime.now(UTC):%Y%m%d%H%M%S%f}"
        (self.spark.createDataFrame([(n, c) for n, c in counts.items() if n in committed], _SWITCH)
         .coalesce(1).write.parquet(table))
        if before_removal is not None:
            before_removal()
        kept = {s.token for s in self.segments()}
        passed = {f"{self.root}/{name}" for name in committed if name.startswith("switch-")}
        for path in self._written & (passed | {s.path for s in old}):
            remove_own_folder(self.spark, path)
            self._written.remove(path)
        for token in self._refused.keys() & {s.token for s in old} - kept:
            remove_own_folder(self.spark, self._refused.pop(token))
        self._written.add(table)
        return [s.path for s in old if s.path.rpartition("/")[2] in self._committed()]

    def prune(self, oldest: int, before_removal: Callable[[], None] | None = None) -> list[str]:
        """Remove the versions before ``oldest``; the newest version always stays.

        A segment that holds both older and kept versions is written anew without the
        older ones.  See :meth:`switch` for the rest.
        """
        found = self.segments()
        oldest = min([oldest, *(s.last for s in found[-1:])])
        old = [s for s in found if s.first < oldest]
        if not old:
            return []
        since = F.greatest("from_version", F.lit(oldest).cast("bigint"))
        kept = [self.rewrite(s, self._read_segment(s).filter(F.col("to_version") >= oldest).withColumn("from_version", since), oldest)
                for s in old if s.last >= oldest]
        return self.switch(old, kept, before_removal)
