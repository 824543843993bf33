"""Board maintenance: upsert, update-only merges and deletes.

Spark's Parquet tables have no MERGE or DELETE, so each operator returns the
next board as a DataFrame; the caller writes it as a new version.  Keys match
by plain equality, so a key with a NULL part never matches: such rows are
inserted again by every upsert.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.functions.stamps import STAMP_LENGTH
from dispatchboard.sources.schemas import BOARD_COLUMNS, CALL_KEY, UPSERT_COLUMNS


def _key_null(keys: Sequence[str]) -> Column:
    return reduce(or_, [F.col(k).isNull() for k in keys])


def split_conflicts(source: DataFrame, keys: Sequence[str] = CALL_KEY,
                    cols: Sequence[str] = UPSERT_COLUMNS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split distinct source rows into (single, null_key, conflicts).

    ``single`` has one row per non-NULL key carried by exactly one distinct
    source row; ``null_key`` holds rows with a NULL key part (they never
    match and are all inserted); ``conflicts`` lists non-NULL keys carried by
    several different rows with their row count ``n_rows`` -- none of those
    rows is applied.
    """
    rows = source.select(*keys, *cols).distinct()
    null_key = rows.filter(_key_null(keys))
    grouped = (rows.filter(~_key_null(keys)).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.max(c).alias(c) for c in cols]))
    single = grouped.filter(F.col("n_rows") == 1).select(*keys, *cols)
    conflicts = grouped.filter(F.col("n_rows") > 1).select(*keys, "n_rows")
    return single, null_key, conflicts


def _tagged(source: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return source.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                         *[F.col(c).alias(f"_v_{c}") for c in cols],
                         F.lit(True).alias("_hit"))


def _on(board: DataFrame, tagged: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(and_, [board[k] == tagged[f"_k_{k}"] for k in keys])


def update_matched(board: DataFrame, source: DataFrame, keys: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """Update-only merge: board rows whose key matches take ``cols`` from the
    source, NULLs included; unmatched source rows are discarded.

    ``source`` must hold at most one row per key.  No join is hinted: the
    optimizer broadcasts a source only when its bytes, texts included, are few.
    """
    tagged = _tagged(source, keys, cols)
    joined = board.join(tagged, _on(board, tagged, keys), "left")
    hit = F.col("_hit").isNotNull()
    out = [F.when(hit, F.col(f"_v_{c}")).otherwise(board[c]).alias(c) if c in cols
           else board[c].alias(c) for c in board.columns]
    return joined.select(*out)


def upsert(board: DataFrame, source: DataFrame, keys: Sequence[str] = CALL_KEY,
           cols: Sequence[str] = UPSERT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Upsert call rows into the board; returns (next board, conflicts).

    A source row whose key matches overwrites ``cols`` of every board row
    with that key, NULLs included; ``comments`` and ``unit_count`` stay.  A
    row with no match is inserted with those two NULL.  A non-NULL key with
    several different source rows is a conflict and none of them applies.

    One full outer join finds the rows to update and those to insert.
    """
    single, null_key, conflicts = split_conflicts(source, keys, cols)

    def as_board(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in keys or c in cols
                           else F.lit(None).cast(board.schema[c].dataType).alias(c)
                           for c in BOARD_COLUMNS])

    tagged = _tagged(single, keys, cols)
    marked = board.withColumn("_board", F.lit(True))
    joined = marked.join(tagged, _on(marked, tagged, keys), "full_outer")
    hit = F.col("_hit").isNotNull()
    on_board = F.col("_board").isNotNull()
    updated = joined.filter(on_board).select(
        *[F.when(hit, F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c) if c in cols
          else F.col(c) for c in BOARD_COLUMNS])
    inserted = joined.filter(~on_board).select(
        *[F.col(f"_k_{k}").alias(k) for k in keys],
        *[F.col(f"_v_{c}").alias(c) for c in cols])
    next_board = updated.unionByName(as_board(inserted)).unionByName(as_board(null_key))
    return next_board, conflicts


def merge_comments(board: DataFrame, narratives: DataFrame) -> DataFrame:
    """Replace ``comments`` on board rows whose call key has a narrative."""
    return update_matched(board, narratives, CALL_KEY, ["comments"])


def merge_unit_counts(board: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``unit_count`` where call key and agency match."""
    return update_matched(board, counts, (*CALL_KEY, "ag_id"), ["unit_count"])


def drop_closed(board: DataFrame) -> DataFrame:
    """Remove rows with a close stamp; the stamp's value does not matter."""
    return board.filter(F.col("xdts").isNull())


def expire(board: DataFrame, cutoff: str, stamp_col: str = "ad_ts") -> DataFrame:
    """Remove rows whose stamp's first 14 characters sort below ``cutoff``.

    A row exactly at the cutoff stays, and so does a NULL stamp.  For a
    14-character cutoff, ``substr(s, 1, 14) < cutoff`` equals ``s < cutoff``,
    so the kept rows are selected on the bare column, which scans can push
    down.
    """
    if len(cutoff) != STAMP_LENGTH:
        raise ValueError("expiry cutoff must be 14 characters")
    return board.filter(F.col(stamp_col).isNull() | (F.col(stamp_col) >= F.lit(cutoff)))
