"""Inner equi-joins of calls with their event's details.

Locations and comments join on the event alone, so every agency's call of an
event gets the event's address and lines; unit history joins on the agency
call.  Plain equality: a NULL key part never matches.  ``small_calls`` marks
the call side as measured small, which turns the join into a broadcast hash
join that streams the large side without shuffling it.

One large incident can hold a good part of all comment lines.  Above the broadcast
bound the lines of such an event are dealt out over several tasks, and no task
sorts or stores the lines it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.operators.sizing import maybe_broadcast

PART_LINES = 100_000  # lines of one event that go to one task, about


def join_location(calls: DataFrame, locations: DataFrame, small_calls: bool = False) -> DataFrame:
    return locations.join(maybe_broadcast(calls, small_calls), "eid", "inner")


def join_comments(calls: DataFrame, comments: DataFrame, small_calls: bool = False,
                  part_lines: int = PART_LINES) -> DataFrame:
    if small_calls:
        return comments.join(F.broadcast(calls), "eid", "inner")
    # at most one event per ``part_lines`` lines, so these are always few
    busy = F.broadcast(comments.groupBy("eid").agg(F.count(F.lit(1)).alias("_lines"))
                       .filter(F.col("_lines") > part_lines)
                       .select("eid", F.ceil(F.col("_lines") / part_lines).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = comments.join(busy, "eid", "left").withColumn("_part", F.pmod(F.xxhash64(*comments.columns), parts).cast("int"))
    copied = calls.join(busy, "eid", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (dealt.drop("_parts").join(copied.drop("_parts").hint("shuffle_hash"), ["eid", "_part"], "inner")
            .drop("_part"))


def join_units(calls: DataFrame, unit_history: DataFrame, small_calls: bool = False) -> DataFrame:
    return unit_history.join(maybe_broadcast(calls, small_calls),
                             ["eid", "num_1", "ag_id"], "inner")


def restrict_to(df: DataFrame, keys: DataFrame, on: list[str] | str,
                small_keys: bool = False) -> DataFrame:
    """Keep rows of ``df`` whose key occurs in ``keys`` (a left semi-join)."""
    return df.join(maybe_broadcast(keys, small_keys), on, "left_semi")
