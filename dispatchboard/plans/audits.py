"""Source views, rule reviews and data checks around the refresh cycle.

Each function reads the cleaned sources (or a board) and returns a
DataFrame.  Groupings that could meet the large incident aggregate map-side
first (counts, sums, distinct pre-aggregation), and the small look-back
slices are joined by size-checked broadcast.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.functions.rules import is_suppressed, matching_rules
from dispatchboard.functions.stamps import (
    cutoff_column,
    cutoff_stamp,
    is_valid_stamp,
    parse_stamp,
    stamp_prefix,
    stamp_suffix,
)
from dispatchboard.operators.aggregates import count_distinct_by, first_lines, ordered_collect
from dispatchboard.operators.filters import after, code_is, flag_set, has_text, suppress_lines
from dispatchboard.operators.joins import join_comments, restrict_to
from dispatchboard.operators.sizing import maybe_broadcast
from dispatchboard.plans.extracts import (
    current_location_rows,
    open_call_slice,
    recent_calls_from,
    visible_comment_lines,
)
from dispatchboard.plans.reference_sql import CLEAN_CTES, NARRATIVE_ORDER, RULES_REGEX, VISIBLE_LINES
from dispatchboard.settings import DEFAULT_SETTINGS, BoardSettings
from dispatchboard.sources.schemas import ADDRESS_COLUMNS, CALL_KEY, SOURCE_SCHEMAS
from dispatchboard.sources.tables import Sources

# ------------------------------------------------------------ filtered views

def lookback_calls(sources: Sources, as_of: datetime | str, minutes: int) -> DataFrame:
    """Call rows created after ``as_of - minutes`` (text comparison), any state."""
    return sources.calls(where=after("ad_ts", cutoff_stamp(as_of, minutes)))


def open_calls(sources: Sources) -> DataFrame:
    return sources.calls(where=flag_set("open_and_curent"))


def current_locations(sources: Sources) -> DataFrame:
    return sources.locations(where=flag_set("curent"))


def plain_comment_lines(sources: Sources) -> DataFrame:
    return sources.comments(where=code_is("comm_key", 0))


def arrived_unit_rows(sources: Sources) -> DataFrame:
    return sources.unit_history(where=code_is("unit_status", "AR"))


def kept_comment_lines(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Comment lines of any class that no rule suppresses; NULL text drops."""
    return suppress_lines(sources.comments(where=has_text("comm")), "comm", settings.rules)


def suppressed_lines(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Suppressed lines with the ids of every rule they match."""
    lines = sources.comments().filter(is_suppressed(F.col("comm"), settings.rules))
    return lines.withColumn("rules", matching_rules(F.col("comm"), settings.rules))


def rule_hits(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per rule: lines it matches and their distinct texts; all rules listed."""
    hits = (suppressed_lines(sources, settings)
            .select(F.explode("rules").alias("rule"), "comm")
            .groupBy("rule").agg(F.count(F.lit(1)).alias("lines"),
                                 F.count_distinct("comm").alias("distinct_texts")))
    spark = hits.sparkSession
    rules = spark.createDataFrame([(r,) for r, _ in settings.rules], "rule string")
    return (rules.join(F.broadcast(hits), "rule", "left")
            .select("rule", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("distinct_texts", F.lit(0)).cast("bigint")
                    .alias("distinct_texts")))


def stamp_parts(sources: Sources) -> DataFrame:
    """Creation stamp split into its 14-character prefix, suffix and time."""
    ad = F.col("ad_ts")
    return sources.calls().select(
        "eid", "num_1", "ag_id", "ad_ts", stamp_prefix(ad).alias("ad_prefix"),
        stamp_suffix(ad).alias("ad_suffix"), parse_stamp(ad).alias("ad_time"))


def tick_cutoffs(ticks: DataFrame, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tick, the text cutoffs of both look-backs and of expiry."""
    t = F.col("as_of")
    return ticks.select(
        "tick_id", "as_of",
        cutoff_column(t, settings.call_minutes).alias("cut_8m"),
        cutoff_column(t, settings.count_minutes).alias("cut_20m"),
        cutoff_column(t, settings.retention_minutes).alias("cut_2h"))


# ------------------------------------------------------------ orphans, keys

def orphan_comments(sources: Sources) -> DataFrame:
    """Events with comment lines but no call; counts aggregate before the join."""
    per_event = sources.comments().groupBy("eid").agg(F.count(F.lit(1)).alias("lines"))
    known = sources.calls().select("eid").distinct()
    return per_event.join(known, "eid", "left_anti")


def orphan_unit_rows(sources: Sources) -> DataFrame:
    """Unit rows matching no agency call by plain equality, grouped."""
    keys = ["eid", "num_1", "ag_id"]
    grouped = sources.unit_history().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    calls = sources.calls().select(*keys).distinct()
    on = reduce(lambda a, b: a & b, [grouped[k] == calls[k] for k in keys])
    return grouped.join(calls, on, "left_anti")


def null_key_calls(sources: Sources) -> DataFrame:
    """Calls whose key lacks ``num_1`` or ``ad_ts``, with row and open counts."""
    calls = sources.calls(where=F.col("num_1").isNull() | (F.col("num_1") == "")
                          | F.col("ad_ts").isNull() | (F.col("ad_ts") == ""))
    return calls.groupBy("eid", "num_1", "ag_id", "ad_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(flag_set("open_and_curent"), 1).otherwise(0)).cast("bigint")
        .alias("open_rows"))


def units_arrived_per_event(sources: Sources) -> DataFrame:
    """Exact distinct arrived units per event, all agencies together.

    Distinct (event, unit) pairs are formed first, so a large incident
    spreads over many tasks before its count is summed.
    """
    pairs = arrived_unit_rows(sources).select("eid", "unid").distinct()
    return pairs.groupBy("eid").agg(F.count("unid").alias("unit_count"))


def approx_units_by_agency(sources: Sources, lg_config_k: int = 12) -> DataFrame:
    """Sketched number of distinct arrived units per agency; exact for few units."""
    rows = arrived_unit_rows(sources).filter(F.col("unid").isNotNull())
    return rows.groupBy("ag_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("unid", lg_config_k)).cast("bigint").alias("units"))


def approx_units_per_event(sources: Sources, lg_config_k: int = 12) -> DataFrame:
    """Per-event estimate of distinct arrived units from HLL sketches.

    ``hll_sketch_agg`` (Apache DataSketches) keeps small sets as exact
    coupon lists and only turns to registers for large ones, so small
    events are counted exactly while the largest incident costs one
    fixed-size sketch; sketches merge map-side, so no distinct set is
    shuffled.  With ``lg_config_k = 12`` the relative standard error is
    about 1.6%.  An event whose units are all NULL gets exactly 0.
    """
    sketch = F.hll_sketch_agg(F.col("unid"), lg_config_k)
    return arrived_unit_rows(sources).groupBy("eid").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("unit_count"))


def conflicting_locations(sources: Sources) -> DataFrame:
    """Events with more than one different current address."""
    addresses = current_locations(sources).select("eid", *ADDRESS_COLUMNS).distinct()
    return (addresses.groupBy("eid").agg(F.count(F.lit(1)).alias("n_current"))
            .filter(F.col("n_current") > 1))


def duplicate_source_rows(sources: Sources) -> DataFrame:
    """Rows, distinct rows and repeats per source table."""
    parts = []
    for name in SOURCE_SCHEMAS:
        df = getattr(sources, name)()
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def check_board(board: DataFrame, as_of: datetime | str,
                settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows breaking each board invariant: closed, expired, null_key, repeated_key."""
    cut = cutoff_stamp(as_of, settings.retention_minutes)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CALL_KEY])
    flat = board.agg(
        F.sum(F.when(F.col("xdts").isNotNull(), 1).otherwise(0)).alias("closed"),
        F.sum(F.when(stamp_prefix(F.col("ad_ts")) < F.lit(cut), 1).otherwise(0)).alias("expired"),
        F.sum(F.when(~keyed, 1).otherwise(0)).alias("null_key"))
    per_rule = flat.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows"))
        for r in ("closed", "expired", "null_key")])).alias("r")).select("r.rule", "r.rows")
    per_key = board.filter(keyed).groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.agg(F.lit("repeated_key").alias("rule"),
                           F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("rows"))
    return per_rule.unionByName(repeated).select(
        "rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


STAMP_COLUMNS = {"calls": ("ad_ts", "udts", "xdts"), "comments": ("cdts",),
                 "board": ("ad_ts", "udts", "xdts")}
NULL_IS_BAD = {("calls", "ad_ts"), ("board", "ad_ts")}


def bad_stamp_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Whole rows of each table holding at least one bad stamp."""
    out = {}
    for name, cols in STAMP_COLUMNS.items():
        df = tables[name]
        bad = [_bad(name, c) for c in cols]
        out[name] = df.filter(reduce(lambda a, b: a | b, bad))
    return out


def _bad(table: str, col: str):
    valid = is_valid_stamp(F.col(col))
    if (table, col) in NULL_IS_BAD:
        return F.col(col).isNull() | ~valid
    return F.col(col).isNotNull() & ~valid


def bad_stamp_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, value) with bad occurrences and their count."""
    parts = []
    for name, cols in STAMP_COLUMNS.items():
        df = tables[name]
        for c in cols:
            parts.append(df.filter(_bad(name, c)).groupBy(F.col(c).alias("value"))
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------- calls and lines

def lost_calls(sources: Sources, as_of: datetime | str,
               settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent open calls whose event has no current address."""
    calls = open_call_slice(sources, cutoff_stamp(as_of, settings.call_minutes), settings)
    keys = calls.calls.select("eid", "num_1", "ag_id", "ad_ts").distinct()
    events = calls.calls.select("eid").distinct()
    placed = restrict_to(current_location_rows(sources, calls.events).select("eid"), events, "eid",
                         small_keys=calls.small).distinct()
    return keys.join(maybe_broadcast(placed, calls.small), "eid", "left_anti")


def duplicate_call_keys(sources: Sources, as_of: datetime | str,
                        settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Non-NULL call keys on several rows of the 8-minute call extract."""
    calls = open_call_slice(sources, cutoff_stamp(as_of, settings.call_minutes), settings)
    extract = recent_calls_from(calls, sources)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CALL_KEY])
    return (extract.filter(keyed).groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def late_comment_lines(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS
                       ) -> DataFrame:
    """Per open call: visible lines with a valid stamp, and how many came
    after its 8-minute window.  Lines are counted per (event, stamp) first,
    so the large incident shrinks to its distinct stamps before the join."""
    calls = (open_calls(sources).select(*CALL_KEY).distinct()
             .withColumn("t", parse_stamp(F.col("ad_ts"))).filter(F.col("t").isNotNull()))
    lines = (visible_comment_lines(sources, settings)
             .withColumn("c", parse_stamp(F.col("cdts"))).filter(F.col("c").isNotNull())
             .groupBy("eid", "c").agg(F.count(F.lit(1)).alias("n")))
    late_after = F.col("t") + F.make_dt_interval(mins=F.lit(settings.call_minutes))
    return calls.join(lines, "eid").groupBy(*CALL_KEY).agg(
        F.sum("n").cast("bigint").alias("total_lines"),
        F.sum(F.when(F.col("c") > late_after, F.col("n")).otherwise(0)).cast("bigint")
        .alias("late_lines"))


def _narrative_lines(sources: Sources, settings: BoardSettings) -> DataFrame:
    return visible_comment_lines(sources, settings).select("eid", "cdts", "lin_grp", "lin_ord", "comm")


def event_texts(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Capped narrative of every event with visible lines, no call join."""
    heads = first_lines(_narrative_lines(sources, settings), ["eid"], settings.lines_needed)
    text = F.substring(F.array_join("texts", settings.separator), 1, settings.narrative_cap)
    return ordered_collect(heads, ["eid"]).select("eid", text.alias("comments"))


def event_narratives(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """:func:`event_texts` with the number of visible lines."""
    counts = _narrative_lines(sources, settings).groupBy("eid").agg(F.count(F.lit(1)).alias("n_lines"))
    return event_texts(sources, settings).join(counts, "eid")


def call_locations(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every open call with every current address of its event, distinct."""
    return recent_calls_from(open_call_slice(sources, None, settings), sources)


def call_comment_lines(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every open call paired with every comment line of its event."""
    calls = open_call_slice(sources, None, settings)
    slim = calls.calls.select("eid", "num_1", "ag_id", "ad_ts")
    return (join_comments(slim, sources.comments(where=calls.events), calls.small)
            .select("eid", "num_1", "ag_id", "ad_ts", "cdts", "lin_grp", "lin_ord",
                    "comm_key", "comm"))


def call_unit_rows(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every open agency call paired with its unit status rows."""
    calls = open_call_slice(sources, None, settings)
    slim = calls.calls.select("eid", "num_1", "ag_id", "ad_ts")
    return (sources.unit_history(where=calls.events)
            .join(maybe_broadcast(slim, calls.small), ["eid", "num_1", "ag_id"])
            .select("eid", "num_1", "ag_id", "ad_ts", "unid", "unit_status"))


def arrived_units_all(sources: Sources, settings: BoardSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct arrived units for every open agency call, any age."""
    calls = open_call_slice(sources, None, settings)
    keys = calls.calls.select("eid", "num_1", "ag_id", "ad_ts").distinct()
    units = calls.narrow(arrived_unit_rows(sources)).select("eid", "num_1", "ag_id", "unid")
    matched = units.join(maybe_broadcast(keys, calls.small), ["eid", "num_1", "ag_id"])
    return count_distinct_by(matched, ["eid", "num_1", "ag_id", "ad_ts"], "unid", "unit_count")


# ------------------------------------------------------------------ reference SQL

def _clean_sql(name: str) -> str:
    return f"WITH {CLEAN_CTES}\n"


LOAD_SQL = {name: _clean_sql(name) + f"SELECT * FROM {name}_c" for name in SOURCE_SCHEMAS}

LOOKBACK_CALLS_SQL = _clean_sql("calls") + "SELECT * FROM calls_c WHERE ad_ts > '$cut_8m'"
OPEN_CALLS_SQL = _clean_sql("calls") + "SELECT * FROM calls_c WHERE open_and_curent = 'T'"
CURRENT_LOCATIONS_SQL = _clean_sql("locations") + "SELECT * FROM locations_c WHERE curent = 'T'"
PLAIN_COMMENT_LINES_SQL = _clean_sql("comments") + "SELECT * FROM comments_c WHERE comm_key = 0"
ARRIVED_UNIT_ROWS_SQL = (_clean_sql("unit_history")
                         + "SELECT * FROM unit_history_c WHERE unit_status = 'AR'")
KEPT_COMMENT_LINES_SQL = (_clean_sql("comments") + "SELECT * FROM comments_c WHERE comm IS NOT NULL"
                          f" AND NOT regexp_matches(comm, '{RULES_REGEX}')")


def _rule_list_sql() -> str:
    items = ", ".join(
        f"CASE WHEN regexp_matches(comm, '{p.replace(chr(39), chr(39) * 2)}') THEN '{r}' END"
        for r, p in DEFAULT_SETTINGS.rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SUPPRESSED_LINES_SQL = (_clean_sql("comments")
                        + f"SELECT *, {_rule_list_sql()} AS rules FROM comments_c "
                        f"WHERE comm IS NOT NULL AND regexp_matches(comm, '{RULES_REGEX}')")

RULE_HITS_SQL = (_clean_sql("comments") + f"""
, s AS (SELECT comm, unnest({_rule_list_sql()}) AS rule FROM comments_c
        WHERE comm IS NOT NULL),
r AS (SELECT unnest(['R1','R2','R3','R4','R5','R6','R7','R8']) AS rule)
SELECT r.rule, CAST(count(s.comm) AS BIGINT) AS lines,
       CAST(count(DISTINCT s.comm) AS BIGINT) AS distinct_texts
FROM r LEFT JOIN s ON r.rule = s.rule GROUP BY r.rule""")

TICK_CUTOFFS_SQL = """
SELECT tick_id, as_of,
       strftime(as_of - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S') AS cut_8m,
       strftime(as_of - INTERVAL 20 MINUTE, '%Y%m%d%H%M%S') AS cut_20m,
       strftime(as_of - INTERVAL 2 HOUR, '%Y%m%d%H%M%S') AS cut_2h
FROM ticks"""

ORPHAN_COMMENTS_SQL = _clean_sql("comments") + """
SELECT eid, count(*) AS lines FROM comments_c
WHERE eid NOT IN (SELECT eid FROM calls_c WHERE eid IS NOT NULL) GROUP BY eid"""

ORPHAN_UNIT_ROWS_SQL = _clean_sql("unit_history") + """
SELECT eid, num_1, ag_id, count(*) AS rows FROM unit_history_c u
WHERE NOT EXISTS (SELECT 1 FROM calls_c a
                  WHERE a.eid = u.eid AND a.num_1 = u.num_1 AND a.ag_id = u.ag_id)
GROUP BY eid, num_1, ag_id"""

NULL_KEY_CALLS_SQL = _clean_sql("calls") + """
SELECT eid, num_1, ag_id, ad_ts, count(*) AS rows,
       CAST(sum(CASE WHEN open_and_curent = 'T' THEN 1 ELSE 0 END) AS BIGINT) AS open_rows
FROM calls_c WHERE num_1 IS NULL OR ad_ts IS NULL GROUP BY eid, num_1, ag_id, ad_ts"""

UNITS_ARRIVED_PER_EVENT_SQL = _clean_sql("unit_history") + """
SELECT eid, count(DISTINCT unid) AS unit_count FROM unit_history_c
WHERE unit_status = 'AR' GROUP BY eid"""

CONFLICTING_LOCATIONS_SQL = _clean_sql("locations") + """
SELECT eid, count(*) AS n_current FROM (
  SELECT DISTINCT eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
  FROM locations_c WHERE curent = 'T') GROUP BY eid HAVING count(*) > 1"""

DUPLICATE_SOURCE_ROWS_SQL = _clean_sql("calls") + "\n UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}_c) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n}_c)) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}_c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n}_c))"
    " AS repeated_rows" for n in SOURCE_SCHEMAS)

CHECK_BOARD_SQL = _clean_sql("board") + """
, k AS (SELECT count(*) AS n FROM board_c
        WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL
        GROUP BY eid, num_1, ad_ts HAVING count(*) > 1)
SELECT 'closed' AS rule, (SELECT count(*) FROM board_c WHERE xdts IS NOT NULL) AS rows
UNION ALL SELECT 'expired', (SELECT count(*) FROM board_c WHERE substr(ad_ts, 1, 14) < '$cut_2h')
UNION ALL SELECT 'null_key', (SELECT count(*) FROM board_c
                              WHERE eid IS NULL OR num_1 IS NULL OR ad_ts IS NULL)
UNION ALL SELECT 'repeated_key', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM k)"""


EVENT_NARRATIVES_SQL = _clean_sql("comments") + f"""
, lines AS ({VISIBLE_LINES})
SELECT eid, substr(string_agg(comm, ' ' ORDER BY {NARRATIVE_ORDER}), 1, 4000) AS comments,
       count(*) AS n_lines
FROM lines GROUP BY eid"""


_PARSE = ("CASE WHEN regexp_full_match(substr({c}, 1, 14), '[0-9]{{14}}') "
          "THEN try_strptime(substr({c}, 1, 14), '%Y%m%d%H%M%S') END")

LATE_COMMENT_LINES_SQL = _clean_sql("calls") + f"""
, lines AS ({VISIBLE_LINES}),
calls AS (SELECT DISTINCT eid, num_1, ad_ts, {_PARSE.format(c='ad_ts')} AS t
          FROM calls_c WHERE open_and_curent = 'T'),
l AS (SELECT eid, {_PARSE.format(c='cdts')} AS c FROM lines)
SELECT a.eid, a.num_1, a.ad_ts, count(*) AS total_lines,
       CAST(sum(CASE WHEN l.c > a.t + INTERVAL 8 MINUTE THEN 1 ELSE 0 END) AS BIGINT)
         AS late_lines
FROM calls a JOIN l ON a.eid = l.eid
WHERE a.t IS NOT NULL AND l.c IS NOT NULL
GROUP BY a.eid, a.num_1, a.ad_ts"""

STAMP_PARTS_SQL = _clean_sql("calls") + f"""
SELECT eid, num_1, ag_id, ad_ts, substr(ad_ts, 1, 14) AS ad_prefix,
       CASE WHEN length(ad_ts) > 14 THEN substr(ad_ts, 15) END AS ad_suffix,
       {_PARSE.format(c='ad_ts')} AS ad_time
FROM calls_c"""

_STAMP_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}_c"
    for t, cols in STAMP_COLUMNS.items() for c in cols)

QUARANTINE_BAD_STAMPS_SQL = _clean_sql("calls") + f"""
, v AS ({_STAMP_VALUES})
SELECT table_name, column_name, value, count(*) AS rows FROM v
WHERE CASE WHEN value IS NULL THEN column_name = 'ad_ts' AND table_name IN ('calls', 'board')
           ELSE NOT (regexp_full_match(value, '[0-9]{{14}}[A-Z]{{0,2}}')
                     AND try_strptime(substr(value, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL) END
GROUP BY table_name, column_name, value"""
