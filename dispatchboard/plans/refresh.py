"""One refresh cycle of the board.

In order, at one ``as_of``: (1) upsert the call extract, (2) replace
narratives, (3) replace arrived-unit counts (matching on the agency left by
step 1), (4) drop closed rows, (5) drop rows created more than two hours
ago.  A new call therefore gets its narrative and count in the cycle that
inserts it.

Closures are only seen on calls the extract copies (open and recent), so a
call that closes later, or loses its open flag when closing, stays on the
board until it expires.  This follows the cycle's definition on purpose.

The 20-minute open-call slice feeds all three extracts; it is cached once
per cycle and its measured size decides whether the extracts broadcast it.  The same measurement bounds the event ids that the
location, comment and unit scans need to read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.functions.stamps import as_datetime, cutoff_stamp
from dispatchboard.operators.filters import after
from dispatchboard.operators.merge import (
    drop_closed,
    expire,
    merge_comments,
    merge_unit_counts,
    upsert,
)
from dispatchboard.operators.sizing import measure
from dispatchboard.plans.extracts import (
    CallSlice,
    arrived_units_from,
    narratives_from,
    open_call_slice,
    recent_calls_from,
)
from dispatchboard.plans.reference_sql import CLEAN_CTES
from dispatchboard.settings import DEFAULT_SETTINGS, BoardSettings
from dispatchboard.sources.schemas import CALL_KEY
from dispatchboard.sources.store import BoardStore
from dispatchboard.sources.tables import Sources


@dataclass
class Extracts:
    """The three sources of a cycle's merges, computed at one ``as_of``."""

    calls: DataFrame
    narratives: DataFrame | None
    counts: DataFrame | None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def cycle_extracts(sources: Sources, as_of: datetime | str,
                   settings: BoardSettings = DEFAULT_SETTINGS, cache: bool = True,
                   details: bool = True) -> Extracts:
    """Compute the call extract for ``as_of``, and unless ``details`` is false the
    narratives and counts."""
    cut_count = cutoff_stamp(as_of, settings.count_minutes)
    cut_call = cutoff_stamp(as_of, settings.call_minutes)
    wide = open_call_slice(sources, cut_count, settings, small=False).calls
    if cache:
        wide = wide.persist(StorageLevel.MEMORY_AND_DISK)
    # the 8-minute slice lies inside the 20-minute one, so the wide slice's
    # event range is a valid (if slightly wider) pre-filter for both
    measured = measure(wide, settings.broadcast_max_rows, "eid")
    events = measured.key_filter("eid")
    slice_count = CallSlice(wide, measured.small, events)
    slice_call = CallSlice(wide.filter(after("ad_ts", cut_call)), measured.small, events)
    return Extracts(
        calls=recent_calls_from(slice_call, sources),
        narratives=narratives_from(slice_call, sources, settings) if details else None,
        counts=arrived_units_from(slice_count, sources) if details else None,
        cached=wide if cache else None,
    )


def apply_extracts(board: DataFrame, ex: Extracts, as_of: datetime | str,
                   settings: BoardSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Steps 1-5 on ``board``; returns (next board, refused conflicting keys)."""
    upserted, conflicts = upsert(board, ex.calls)
    narrated = merge_comments(upserted, ex.narratives)
    counted = merge_unit_counts(narrated, ex.counts)
    kept = expire(drop_closed(counted), cutoff_stamp(as_of, settings.retention_minutes))
    return kept, conflicts


def refresh_board(board: DataFrame, sources: Sources, as_of: datetime | str,
                  settings: BoardSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Lazy next board and conflicts for one cycle (no caching)."""
    ex = cycle_extracts(sources, as_of, settings, cache=False)
    return apply_extracts(board, ex, as_of, settings)


def run_refresh(store: BoardStore, sources: Sources, as_of: datetime | str, version: int,
                settings: BoardSettings = DEFAULT_SETTINGS,
                quarantine: str | None = None) -> DataFrame:
    """Run one whole cycle from the store's newest board and commit it.

    Writes the conflicting keys (below ``quarantine``, when given) and the next
    board as version ``version``, and returns that version read back -- so
    the next cycle starts from files, not from a growing plan.  A cycle that
    fails leaves no complete version behind.
    """
    board = store.read_latest()
    ex = cycle_extracts(sources, as_of, settings)
    # the call extract feeds both the quarantine and the upsert
    ex.calls = ex.calls.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        next_board, conflicts = apply_extracts(board, ex, as_of, settings)
        at = F.lit(str(as_datetime(as_of))).cast("timestamp_ntz")
        refused = conflicts.select(F.lit(version).cast("bigint").alias("tick_id"), at.alias("as_of"),
                                   *CALL_KEY, F.col("n_rows").cast("bigint"))
        store.write_board(next_board, version, refused, quarantine)
    finally:
        ex.calls.unpersist()
        ex.release()
    return store.read_version(version)


DROP_CLOSED_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM board_c WHERE xdts IS NULL"

EXPIRE_BOARD_SQL = (f"WITH {CLEAN_CTES}\nSELECT * FROM board_c "
                    "WHERE ad_ts IS NULL OR substr(ad_ts, 1, 14) >= '$cut_2h'")
