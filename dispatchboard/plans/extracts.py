"""The three extracts of a refresh cycle.

* :func:`recent_calls` -- open calls of the last 8 minutes with their
  current address, as distinct rows (the upsert source).
* :func:`call_narratives` -- each recent call's visible comment lines joined
  into one ordered text of at most 4000 characters.
* :func:`arrived_units` -- distinct units that arrived at each open agency
  call of the last 20 minutes.

All three start from a look-back slice of open calls.  The slice is small
next to the sources: its size is measured once, and when it is under the
broadcast bound the large tables (locations, comments, unit history) are
streamed against it without being shuffled, and the same measurement gives
the slice's event-id range, which is handed to their scans as an exact
pre-filter: events are numbered as they are created, so the lines, addresses
and unit rows of recent calls sit in a narrow id range, and Parquet skips the
row groups outside it instead of reading whole tables every cycle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.functions.rules import is_visible
from dispatchboard.functions.stamps import cutoff_stamp
from dispatchboard.functions.text import join_lines, repeat_each
from dispatchboard.operators.aggregates import count_distinct_by, first_lines, ordered_collect
from dispatchboard.operators.filters import after, code_is, flag_set, has_text, suppress_lines
from dispatchboard.operators.joins import join_comments, join_location, join_units
from dispatchboard.operators.sizing import measure
from dispatchboard.settings import DEFAULT_SETTINGS, BoardSettings
from dispatchboard.sources.schemas import CALL_KEY, EXTRACT_COLUMNS
from dispatchboard.sources.tables import Sources


@dataclass
class CallSlice:
    """Open calls created after a cutoff, with a measured size verdict.

    ``events`` is the pre-filter on ``eid`` that the measured key range of a
    small slice allows on the tables joined to it; None when not measured.
    """

    calls: DataFrame
    small: bool
    events: Column | None = None

    def scan_filter(self, where: Column) -> Column:
        """``where`` narrowed to rows whose event can meet the slice."""
        return where if self.events is None else where & self.events

    def narrow(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose event can meet the slice (pushed to its scan)."""
        return df if self.events is None else df.filter(self.events)


def open_call_slice(sources: Sources, cutoff: str | None,
                    settings: BoardSettings = DEFAULT_SETTINGS,
                    small: bool | None = None) -> CallSlice:
    """Open calls (``open_and_curent = 'T'``) with ``ad_ts`` after ``cutoff``.

    Both predicates reach the scan.  ``cutoff=None`` means no time limit.
    The slice is measured against ``broadcast_max_rows`` unless the caller
    already knows its verdict.
    """
    where = flag_set("open_and_curent")
    if cutoff is not None:
        where = where & after("ad_ts", cutoff)
    calls = sources.calls(where=where)
    if small is not None:
        return CallSlice(calls, small)
    measured = measure(calls, settings.broadcast_max_rows, "eid")
    return CallSlice(calls, measured.small, measured.key_filter("eid"))


def current_location_rows(sources: Sources, events: Column | None = None) -> DataFrame:
    where = flag_set("curent")
    return sources.locations(where=where if events is None else where & events)


def visible_comment_lines(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS
                          ) -> DataFrame:
    """Plain narrative lines (``comm_key = 0``) that no suppression rule hides."""
    plain = sources.comments(where=code_is("comm_key", 0) & has_text("comm"))
    return suppress_lines(plain, "comm", settings.rules)


def visible_lines_of(calls: CallSlice, sources: Sources,
                     settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Visible plain lines of the events of ``calls``.

    The lines are joined to the events first and checked against the rules
    after: the rule check reads a column of the event side, so the optimizer
    keeps it above the join and the regexes run only on lines of recent
    events, not on the whole comments table.
    """
    per_event = calls.calls.groupBy("eid").agg(F.count(F.lit(1)).alias("_calls"))
    plain = sources.comments(where=calls.scan_filter(code_is("comm_key", 0) & has_text("comm")))
    joined = join_comments(per_event, plain, small_calls=calls.small)
    text = F.when(F.col("_calls") > 0, F.col("comm"))
    return joined.filter(is_visible(text, settings.rules)).drop("_calls")


# ---------------------------------------------------------------- recent calls

def recent_calls_from(calls: CallSlice, sources: Sources) -> DataFrame:
    """Pair each open call of the slice with every current address of its event."""
    slim = calls.calls.select("eid", *[c for c in EXTRACT_COLUMNS[:8] if c != "eid"], "esz")
    joined = join_location(slim, current_location_rows(sources, calls.events),
                           small_calls=calls.small)
    return joined.select(*EXTRACT_COLUMNS).distinct()


def recent_calls(sources: Sources, as_of: datetime | str,
                 settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct open calls of the last ``call_minutes`` with their current address."""
    cut = cutoff_stamp(as_of, settings.call_minutes)
    return recent_calls_from(open_call_slice(sources, cut, settings), sources)


# ------------------------------------------------------------------ narratives

def call_copies(calls: DataFrame) -> DataFrame:
    """Rows per call key: each calls row brings its event's lines once."""
    return calls.groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("copies"))


def event_line_heads(lines: DataFrame, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per event, the first lines in narrative order -- as many as can reach
    the capped text -- as an ordered array ``texts``."""
    heads = first_lines(lines.select("eid", "cdts", "lin_grp", "lin_ord", "comm"),
                        ["eid"], settings.lines_needed)
    return ordered_collect(heads, ["eid"])


def narratives_from(calls: CallSlice, sources: Sources,
                    settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    copies = call_copies(calls.calls)
    heads = event_line_heads(visible_lines_of(calls, sources, settings), settings)
    texts = repeat_each(F.col("texts"), F.col("copies"), settings.lines_needed)
    return copies.join(heads, "eid").select(
        *CALL_KEY,
        join_lines(texts, settings.separator, settings.narrative_cap,
                   settings.lines_needed).alias("comments"))


def call_narratives(sources: Sources, as_of: datetime | str,
                    settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One capped, ordered narrative per recent open call key with visible lines.

    Lines join on the event, whatever the agency, and an exactly repeated
    calls row brings every line twice.  Only the first ``lines_needed``
    lines of each event can reach the 4000-character text, and only those
    are collected, so a huge incident never gathers in one task.
    """
    cut = cutoff_stamp(as_of, settings.call_minutes)
    return narratives_from(open_call_slice(sources, cut, settings), sources, settings)


def ordered_call_lines(sources: Sources, as_of: datetime | str,
                       settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each recent call's visible lines as an ordered array, nothing cut.

    This diagnostic returns whole groups by definition: one output row holds
    every visible line of the call's event.
    """
    calls = open_call_slice(sources, cutoff_stamp(as_of, settings.call_minutes), settings)
    per_event = ordered_collect(visible_lines_of(calls, sources, settings), ["eid"])
    return call_copies(calls.calls).join(per_event, "eid").select(
        *CALL_KEY, repeat_each(F.col("texts"), F.col("copies")).alias("lines"))


def narrative_truncations(sources: Sources, as_of: datetime | str,
                          settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent calls whose joined narrative is longer than the cap.

    ``full_chars`` and ``n_lines`` come from sums and counts per event, which
    aggregate map-side, so no text is ever assembled.
    """
    calls = open_call_slice(sources, cutoff_stamp(as_of, settings.call_minutes), settings)
    lines = visible_lines_of(calls, sources, settings)
    per_event = lines.groupBy("eid").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.length("comm")).alias("chars"))
    sep = len(settings.separator)
    out = call_copies(calls.calls).join(per_event, "eid").select(
        *CALL_KEY,
        (F.col("copies") * F.col("chars") + (F.col("copies") * F.col("n") - 1) * sep)
        .cast("bigint").alias("full_chars"),
        (F.col("copies") * F.col("n")).cast("bigint").alias("n_lines"))
    return out.filter(F.col("full_chars") > settings.narrative_cap)


# --------------------------------------------------------------- arrived units

def arrived_units_from(calls: CallSlice, sources: Sources) -> DataFrame:
    keys = calls.calls.select("eid", "num_1", "ag_id", "ad_ts").distinct()
    arrivals = sources.unit_history(where=calls.scan_filter(code_is("unit_status", "AR")))
    matched = join_units(keys, arrivals.select("eid", "num_1", "ag_id", "unid"),
                         small_calls=calls.small)
    return count_distinct_by(matched, ["eid", "num_1", "ag_id", "ad_ts"], "unid", "unit_count")


def arrived_units(sources: Sources, as_of: datetime | str,
                  settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct arrived units per open agency call of the last ``count_minutes``."""
    cut = cutoff_stamp(as_of, settings.count_minutes)
    return arrived_units_from(open_call_slice(sources, cut, settings), sources)
