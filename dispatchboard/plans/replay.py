"""Replay refresh cycles over a run of clock ticks as one set-based job.

Running the cycle once per tick would scan the large sources once per tick.
The replay instead uses the shape of the cycle.  The sources do not change
between ticks, and every test the cycle applies to a call depends only on
its key: the look-backs compare ``ad_ts`` (part of the key) with a cutoff
that only grows with the clock, so a key is recent during a *prefix* of the
ticks, and expires after a prefix.  Hence, over ticks 1..m:

* the extract rows, narratives and counts a key receives are the same at
  every tick at which it is recent, so they are computed once, at tick 1;
* every merge lands at tick 1, and later ticks only repeat it;
* a row then stays until its expiry tick (or is gone at tick 1 if closed);
* a closed extract row is inserted and removed again at every tick while
  recent, and a row with a NULL key part is inserted once more per tick.

So each board row becomes a *span* of ticks with fixed values, and per-tick
versions, the final board, change counts and call lifecycles are all read
off the spans with a few joins and aggregations.  Where the clock steps back
the prefix argument would fail, so a run is split there into blocks, and each
block starts from the board that the one before it left.

Tick positions ``j`` count from 1 within the replayed run; position 0 is the
starting board.  The clock has one small row per refresh, so it is taken to the
driver, and the cutoffs of a block are applied as literal arrays: no join
against the clock is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchboard.functions.stamps import cutoff_stamp, stamp_prefix
from dispatchboard.operators.merge import split_conflicts, update_matched
from dispatchboard.plans.extracts import open_call_slice, recent_calls_from
from dispatchboard.plans.refresh import cycle_extracts, run_refresh
from dispatchboard.session import new_run_folder, remove_own_folder
from dispatchboard.settings import DEFAULT_SETTINGS, BoardSettings
from dispatchboard.sources.schemas import BOARD, BOARD_COLUMNS, CALL_KEY, CONFLICTS, UPSERT_COLUMNS
from dispatchboard.sources.store import BoardStore
from dispatchboard.sources.tables import Sources

BLOCK_TICKS = 5_000  # longer runs are replayed in several blocks
TASK_ROWS = 500_000  # rows of all ticks' boards that one task writes, about


@dataclass(frozen=True)
class Schedule:
    """Ticks of one run, ordered by tick id."""

    ticks: tuple[tuple[int, datetime], ...]

    @classmethod
    def from_ticks(cls, ticks: DataFrame, first: int | None = None,
                   last: int | None = None) -> "Schedule":
        sel = ticks
        if first is not None:
            sel = sel.filter(F.col("tick_id") >= first)
        if last is not None:
            sel = sel.filter(F.col("tick_id") <= last)
        rows = sel.select("tick_id", "as_of").orderBy("tick_id").collect()
        return cls(tuple((int(r.tick_id), r.as_of) for r in rows))

    @property
    def m(self) -> int:
        return len(self.ticks)

    @property
    def ids(self) -> Column:
        """Tick ids by position (1-based) as one array expression."""
        return literal_array([tid for tid, _ in self.ticks], "bigint")

    def blocks(self, most: int = BLOCK_TICKS) -> list["Schedule"]:
        """Consecutive ticks, at most ``most`` each, whose times never decrease."""
        found: list[list[tuple[int, datetime]]] = []
        for tick in self.ticks:
            if not found or tick[1] < found[-1][-1][1] or len(found[-1]) == most:
                found.append([])
            found[-1].append(tick)
        return [Schedule(tuple(block)) for block in found]

    def cuts(self, minutes: int) -> list[str]:
        return [cutoff_stamp(t, minutes) for _, t in self.ticks]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Positions with their tick id and time (one row per tick)."""
        rows = [(j + 1, tid, t) for j, (tid, t) in enumerate(self.ticks)]
        return spark.createDataFrame(rows, "j int, tick_id bigint, as_of timestamp_ntz")


def literal_array(values: list, element_type: str) -> Column:
    """An array of plain values (no commas) as one expression.

    The values travel as a single joined string that is split and cast; the
    optimizer folds this into one array literal.  An array of per-value
    literals would cost one round trip to the JVM per value and a wide tree
    that every later projection analyzes again.
    """
    if not values:
        return F.array().cast(f"array<{element_type}>")
    return F.split(F.lit(",".join(str(v) for v in values)), ",").cast(f"array<{element_type}>")


def _count_below(cuts: Column, value: Column, inclusive: bool = False) -> Column:
    """How many of the array ``cuts`` sort before ``value`` (or equal it)."""
    if inclusive:
        return F.size(F.filter(cuts, lambda c: c <= value))
    return F.size(F.filter(cuts, lambda c: c < value))


def _tick_id(schedule: Schedule, j: Column) -> Column:
    return F.element_at(schedule.ids, j)


class Replay:
    """Spans of board rows over one block of ticks (see module docs).

    Without ``details`` the rows keep the texts and counts they had, which saves
    reading comments and unit history where only the comings and goings matter.
    """

    def __init__(self, board: DataFrame, sources: Sources, schedule: Schedule,
                 settings: BoardSettings = DEFAULT_SETTINGS, details: bool = True,
                 keep_refused: bool = False):
        if len(schedule.blocks(schedule.m + 1)) != 1:
            raise ValueError("a block has ticks, and their times do not decrease")
        self.schedule = schedule
        self.settings = settings
        self.m = schedule.m
        first_as_of = schedule.ticks[0][1]
        # Counts need no cutoff list of their own: a key recent by the count
        # look-back at any tick of the run is recent at the first one, where
        # the extract is taken.
        cut8 = literal_array(schedule.cuts(settings.call_minutes), "string")
        cut2h = literal_array(schedule.cuts(settings.retention_minutes), "string")
        ex = cycle_extracts(sources, first_as_of, settings, details=details)

        def recent8(c: str = "ad_ts") -> Column:
            return _count_below(cut8, F.col(c))

        def alive(c: str = "ad_ts") -> Column:
            # ticks before expiry: the cutoff has not passed the 14-char prefix
            return F.when(F.col(c).isNull(), F.lit(self.m)).otherwise(
                _count_below(cut2h, stamp_prefix(F.col(c)), inclusive=True))

        # pieces read by several branches below are computed once
        calls = ex.calls.persist(StorageLevel.MEMORY_AND_DISK)
        single, null_key, conflicts = split_conflicts(calls)
        cached = [calls] + [df.persist(StorageLevel.MEMORY_AND_DISK)
                            for df in (single, ex.narratives, ex.counts) if df is not None]

        def with_details(df: DataFrame) -> DataFrame:
            if not details:
                return df
            narrated = update_matched(df, ex.narratives, CALL_KEY, ["comments"])
            return update_matched(narrated, ex.counts, (*CALL_KEY, "ag_id"), ["unit_count"])

        # starting rows: steps 1-3 land at tick 1
        had = (board.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CALL_KEY]))
               .groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("had")))
        marked = single.withColumn("_upd", F.lit(True))
        upd = update_matched(board.withColumn("_upd", F.lit(False)), marked, CALL_KEY,
                             [*UPSERT_COLUMNS, "_upd"])
        a_rows = with_details(upd)
        closed = F.col("xdts").isNotNull()
        start = a_rows.select(
            *BOARD_COLUMNS, F.lit("start").alias("kind"), F.lit(0).alias("first_j"),
            F.when(closed, F.lit(0)).otherwise(alive()).alias("last_j"),
            closed.alias("closed"), F.col("_upd").alias("updated"), recent8().alias("last8"),
            alive().alias("alive"))

        # extract rows whose key is not on the starting board: inserted at tick 1
        fresh_rows = single.join(had, list(CALL_KEY), "left_anti")
        b_rows = with_details(self._as_board(fresh_rows))
        fresh = b_rows.select(
            *BOARD_COLUMNS, F.lit("fresh").alias("kind"), F.lit(1).alias("first_j"),
            alive().alias("last_j"), F.col("xdts").isNotNull().alias("closed"),
            F.lit(False).alias("updated"), recent8().alias("last8"), alive().alias("alive"))

        # closed extract rows already on the board: re-inserted and closed at ticks 2..last8
        known = self._as_board(single.filter(F.col("xdts").isNotNull())
                               .join(had, list(CALL_KEY), "left_semi")).select(
            *BOARD_COLUMNS, F.lit("known").alias("kind"), F.lit(1).alias("first_j"),
            F.lit(0).alias("last_j"), F.lit(True).alias("closed"), F.lit(False).alias("updated"),
            recent8().alias("last8"), alive().alias("alive"))

        # NULL-key extract rows: one more copy at every recent tick
        copies = self._as_board(null_key).select(
            *BOARD_COLUMNS, F.lit("null").alias("kind"), F.lit(1).alias("first_j"),
            alive().alias("last_j"), F.col("xdts").isNotNull().alias("closed"),
            F.lit(False).alias("updated"), recent8().alias("last8"), alive().alias("alive"))

        # One table of spans, written once to the shared folder: everything
        # below reads it, and its lineage ends there.
        spark = board.sparkSession
        self.folder = new_run_folder(spark, "replay")
        try:
            (start.unionByName(fresh).unionByName(known).unionByName(copies)
             .write.parquet(self.folder))
            if keep_refused:
                conflicts.write.parquet(f"{self.folder}-refused")
        finally:
            for df in cached:
                df.unpersist()
            ex.release()
        self.table = spark.read.parquet(self.folder)
        self.start_spans = self.table.filter(F.col("kind") == "start")
        self.fresh_spans = self.table.filter(F.col("kind") == "fresh")
        self.closed_known = self.table.filter(F.col("kind") == "known")
        self.null_rows = self.table.filter(F.col("kind") == "null")
        self.spark = board.sparkSession

    # -- helpers --------------------------------------------------------------
    @staticmethod
    def _as_board(df: DataFrame) -> DataFrame:
        """The 17 board columns (missing ones NULL) plus any ``_`` helper columns."""
        cols = [F.col(f.name) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in BOARD.fields]
        return df.select(*cols, *[c for c in df.columns if c.startswith("_")])

    # -- spans ----------------------------------------------------------------
    def spans(self) -> DataFrame:
        """Board rows with the positions ``first_j..last_j`` they are on the
        board after (an empty span when ``last_j < first_j``)."""
        start = self.start_spans.select(*BOARD_COLUMNS, "first_j", "last_j")
        fresh = self.fresh_spans.filter(~F.col("closed")).select(*BOARD_COLUMNS, "first_j",
                                                                 "last_j")
        copies = (self.null_rows.filter(~F.col("closed") & (F.col("last8") >= 1))
                  .select(*BOARD_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("last8")))
                          .alias("first_j"), F.col("alive").alias("last_j")))
        return start.unionByName(fresh).unionByName(copies)

    def final_board(self) -> DataFrame:
        """The board after the last tick of the run."""
        return self.spans().filter(F.col("last_j") == self.m).select(*BOARD_COLUMNS)

    def version_ranges(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Board rows with the tick ids ``from_version..to_version`` whose
        boards hold them: the form the board store keeps.  Only the boards at
        positions ``first..last`` count."""
        last = self.m if last is None else last
        lo = F.greatest(F.col("first_j"), F.lit(first))
        hi = F.least(F.col("last_j"), F.lit(last))
        return (self.spans().filter((F.col("last_j") >= first) & (F.col("first_j") <= last) & (hi >= lo))
                .select(*BOARD_COLUMNS, _tick_id(self.schedule, lo).alias("from_version"),
                        _tick_id(self.schedule, hi).alias("to_version")))

    def versions(self) -> DataFrame:
        """Every tick's board, tagged with its tick id in ``version``.

        A row is repeated for each tick that it stays, so the spans are first dealt
        out by the number of rows they become.
        """
        lo = F.greatest(F.col("first_j"), F.lit(1))
        spans = self.spans().filter(F.col("last_j") >= lo)
        rows = spans.agg(F.sum(F.col("last_j") - lo + 1)).first()[0] or 0
        return (spans.repartition(rows // TASK_ROWS + 1, *CALL_KEY, "first_j")
                .withColumn("j", F.explode(F.sequence(lo, F.col("last_j"))))
                .select(*BOARD_COLUMNS, _tick_id(self.schedule, F.col("j")).alias("version")))

    # -- change feed ----------------------------------------------------------
    def _events(self) -> DataFrame:
        """Range events (lo, hi, inserted, updated, closed, expired): the
        amounts apply at every position lo..hi.  Each span row yields its
        events in one pass over the span table."""
        m = self.m
        kind, closed, updated = F.col("kind"), F.col("closed"), F.col("updated")
        last8, last_j, alive = F.col("last8"), F.col("last_j"), F.col("alive")

        def ev(cond: Column, lo, hi, ins=0, upd=0, clo=0, exp=0) -> Column:
            def c(v):
                return v if isinstance(v, Column) else F.lit(v)
            return F.when(cond, F.struct(
                c(lo).cast("int").alias("lo"), c(hi).cast("int").alias("hi"),
                c(ins).cast("bigint").alias("inserted"), c(upd).cast("bigint").alias("updated"),
                c(clo).cast("bigint").alias("closed"), c(exp).cast("bigint").alias("expired")))

        start, fresh = kind == "start", kind == "fresh"
        known, null = kind == "known", kind == "null"
        events = [
            ev(start & updated, 1, 1, upd=1),
            ev(start & updated & ~closed, 2, last8, upd=1),
            ev(start & closed, 1, 1, clo=1),
            ev(start & ~closed & (last_j < m), last_j + 1, last_j + 1, exp=1),
            ev(fresh, 1, 1, ins=1),
            ev(fresh & ~closed, 2, last8, upd=1),
            ev(fresh & closed, 1, 1, clo=1),
            ev(fresh & closed, 2, last8, ins=1, clo=1),
            ev(fresh & ~closed & (last_j < m), last_j + 1, last_j + 1, exp=1),
            ev(known, 2, last8, ins=1, clo=1),
            ev(null, 1, last8, ins=1),
            ev(null & closed, 1, last8, clo=1),
            ev(null & ~closed & (alive < m), alive + 1, alive + 1, exp=last8),
        ]
        exploded = self.table.select(
            F.explode(F.filter(F.array(*events), lambda e: e.isNotNull())).alias("e"))
        return exploded.select("e.*").filter(F.col("hi") >= F.col("lo"))

    def change_feed(self) -> DataFrame:
        """Per tick: rows before, inserted, updated, closed, expired, rows after."""
        names = ["inserted", "updated", "closed", "expired"]
        events = self._events()
        starts = events.groupBy(F.col("lo").alias("j")).agg(*[F.sum(c).alias(c) for c in names])
        ends = events.groupBy((F.col("hi") + 1).alias("j")).agg(
            *[(-F.sum(c)).alias(c) for c in names])
        deltas = starts.unionByName(ends).groupBy("j").agg(*[F.sum(c).alias(c) for c in names])
        frame = self.schedule.frame(self.spark).join(deltas, "j", "left").fillna(0, subset=names)
        upto = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for c in names:
            frame = frame.withColumn(c, F.sum(c).over(upto))
        start_rows = self.start_spans.count()
        net = F.sum(F.col("inserted") - F.col("closed") - F.col("expired")).over(upto)
        out = frame.withColumn("rows_after", F.lit(start_rows) + net)
        return out.select(
            "tick_id", "as_of",
            (F.col("rows_after") - F.col("inserted") + F.col("closed") + F.col("expired"))
            .cast("bigint").alias("rows_before"),
            F.col("inserted").cast("bigint"), F.col("updated").cast("bigint").alias("updated_calls"),
            F.col("closed").cast("bigint"), F.col("expired").cast("bigint"),
            F.col("rows_after").cast("bigint"))

    # -- lifecycle ------------------------------------------------------------
    def stays(self, before: int, new: bool) -> DataFrame:
        """Per call key with no NULL part: first and last tick on the board, ticks
        on it, and whether it then left closed.

        ``before`` is the id of the tick that left the starting board.  That tick
        counts only if ``new``; otherwise the block before has counted it.
        """
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CALL_KEY])
        start = self.start_spans.filter(keyed).select(*CALL_KEY, "first_j", "last_j", "closed")
        fresh = (self.fresh_spans.filter(keyed & ~F.col("closed"))
                 .select(*CALL_KEY, "first_j", "last_j", "closed"))
        spans = start.unionByName(fresh).filter(F.col("last_j") >= F.col("first_j"))
        per_key = spans.groupBy(*CALL_KEY).agg(
            F.min("first_j").alias("first_j"), F.max("last_j").alias("last_j"),
            F.collect_set(F.when(F.col("closed"), F.col("last_j"))).alias("closed_at"))

        def label(j: Column) -> Column:
            return F.when(j == 0, F.lit(before).cast("bigint")).otherwise(
                _tick_id(self.schedule, j))

        counted = F.greatest(F.col("first_j"), F.lit(0 if new else 1))
        return per_key.select(
            *CALL_KEY, label(F.col("first_j")).alias("first_tick"),
            label(F.col("last_j")).alias("last_tick"),
            (F.col("last_j") - counted + 1).cast("bigint").alias("ticks_on"),
            F.array_contains("closed_at", F.col("last_j")).alias("closed"))

    def refused(self, ticks: Schedule) -> DataFrame:
        """For each of ``ticks``, the call keys its upsert refuses; needs ``keep_refused``."""
        conflicts = self.spark.read.parquet(f"{self.folder}-refused")
        return _refusals(conflicts, self.spark, ticks, self.settings)

    def discard(self) -> None:
        """Remove the tables of this replay; nothing can be read from it afterwards."""
        remove_own_folder(self.spark, self.folder)
        remove_own_folder(self.spark, f"{self.folder}-refused")


def replay_blocks(board: DataFrame, sources: Sources, schedule: Schedule,
                  settings: BoardSettings = DEFAULT_SETTINGS, details: bool = True) -> list[Replay]:
    """A run of any length under any clock, as one replay for each of its blocks."""
    found: list[Replay] = []
    for block in schedule.blocks():
        found.append(Replay(found[-1].final_board() if found else board, sources, block, settings,
                            details))
    return found


def board_versions(board: DataFrame, sources: Sources, schedule: Schedule) -> DataFrame:
    """Every tick's board, tagged with its tick id in ``version``."""
    parts = [replay.versions() for replay in replay_blocks(board, sources, schedule)]
    none = board.limit(0).select(*BOARD_COLUMNS, F.lit(0).cast("bigint").alias("version"))
    return reduce(DataFrame.unionByName, parts) if parts else none


def change_feed(board: DataFrame, sources: Sources, schedule: Schedule) -> DataFrame:
    """Per tick: rows before, inserted, updated, closed, expired, rows after."""
    parts = [replay.change_feed() for replay in replay_blocks(board, sources, schedule, details=False)]
    none = ("tick_id bigint, as_of timestamp_ntz, rows_before bigint, inserted bigint, "
            "updated_calls bigint, closed bigint, expired bigint, rows_after bigint")
    return reduce(DataFrame.unionByName, parts) if parts else board.sparkSession.createDataFrame([], none)


def lifecycles(board: DataFrame, sources: Sources, schedule: Schedule) -> DataFrame:
    """Per call key with no NULL part: when it was on the board and why it left.

    Tick 0 stands for the starting board.
    """
    zero = F.lit(0).cast("bigint")
    stays = [board.select(*CALL_KEY).dropna().distinct().select(
        *CALL_KEY, zero.alias("first_tick"), zero.alias("last_tick"),
        F.lit(1).cast("bigint").alias("ticks_on"), F.lit(False).alias("closed"), F.lit(0).alias("block"))]
    last = 0
    for number, replay in enumerate(replay_blocks(board, sources, schedule, details=False)):
        stays = stays if number else []
        stays.append(replay.stays(last, new=not number).withColumn("block", F.lit(number)))
        last = replay.schedule.ticks[-1][0]
    newest = F.struct("last_tick", "block")  # a later block knows how a stay of the one before ended
    whole = reduce(DataFrame.unionByName, stays).groupBy(*CALL_KEY).agg(
        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"),
        F.sum("ticks_on").alias("ticks_on"), F.max_by("closed", newest).alias("closed"))
    left = F.when(F.col("closed"), F.lit("closed")).otherwise(F.lit("expired"))
    return whole.select(*CALL_KEY, "first_tick", "last_tick", "ticks_on",
                        F.when(F.col("last_tick") == last, F.lit("on_board")).otherwise(left).alias("exit"))


def _refusals(conflicts: DataFrame, spark: SparkSession, schedule: Schedule, settings: BoardSettings) -> DataFrame:
    """Refused keys at each tick at which their calls are recent."""
    recent = F.transform(literal_array(schedule.cuts(settings.call_minutes), "string"),
                         lambda cut, at: F.when(F.col("ad_ts") > cut, at + 1))
    keys = conflicts.withColumn("j", F.explode(F.array_compact(recent)))
    return keys.join(schedule.frame(spark), "j").select(
        "tick_id", "as_of", *CALL_KEY, F.col("n_rows").cast("bigint"))


def refused_keys(spark: SparkSession, sources: Sources, schedule: Schedule,
                 settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tick, the call keys its upsert refuses and their different rows.

    They follow from the calls and addresses alone, whatever the board holds.
    """
    if not schedule.m:
        return spark.createDataFrame([], CONFLICTS)
    oldest = min(schedule.cuts(settings.call_minutes))
    calls = recent_calls_from(open_call_slice(sources, oldest, settings), sources)
    return _refusals(split_conflicts(calls)[2], spark, schedule, settings)


def replay_sequential(store: BoardStore, sources: Sources, schedule: Schedule,
                      settings: BoardSettings = DEFAULT_SETTINGS,
                      quarantine: str | None = None) -> DataFrame:
    """Run and commit the cycle once per tick, in tick order."""
    board = store.read_latest()
    for tick_id, as_of in schedule.ticks:
        board = run_refresh(store, sources, as_of, tick_id, settings, quarantine)
    return board


def advance(store: BoardStore, sources: Sources, ticks: DataFrame,
            settings: BoardSettings = DEFAULT_SETTINGS, quarantine: str | None = None,
            commit_ticks: int = BLOCK_TICKS) -> int | None:
    """Bring the store up to the newest tick in ``ticks``.

    Ticks at or below the newest complete version are skipped, so replaying
    the same ticks writes nothing twice.  The remaining ticks are replayed from
    the newest board in one go, so the sources are read once for all of them, and
    committed in order, one version per tick, at most ``commit_ticks`` at a time.
    Returns the newest complete version.
    """
    latest = store.latest_version()
    schedule = Schedule.from_ticks(ticks, first=None if latest is None else latest + 1)
    for block in schedule.blocks(max(commit_ticks, BLOCK_TICKS)):
        replay = Replay(store.read_latest(), sources, block, settings, keep_refused=quarantine is not None)
        done = 0
        for part in block.blocks(commit_ticks):
            refused = None if quarantine is None else replay.refused(part)
            store.write(replay.version_ranges(done + 1, done + part.m), part.ticks[0][0], part.ticks[-1][0],
                        refused, quarantine)
            done += part.m
        replay.discard()
    return store.latest_version()
