"""Row filters of a refresh cycle.

Each predicate is also offered as a Column so that plans can hand it to the
source reader, which applies it before ``''`` becomes NULL and lets the scan
push it down.  All of them give the same answer for ``''`` as for NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.functions.rules import is_visible
from dispatchboard.settings import SUPPRESSION_RULES


def after(stamp_col: str, cutoff: str) -> Column:
    """Stamp sorts after the 14-digit cutoff, as text.

    A suffixed stamp on the cutoff second passes, a bare one fails, NULL
    fails and there is no upper bound.
    """
    return F.col(stamp_col) > F.lit(cutoff)


def flag_set(flag_col: str) -> Column:
    """Live-version flag equals ``'T'`` exactly."""
    return F.col(flag_col) == F.lit("T")


def code_is(col: str, value: object) -> Column:
    """Rows of one class, such as ``comm_key = 0`` or ``unit_status = 'AR'``."""
    return F.col(col) == F.lit(value)


def has_text(col: str) -> Column:
    """Non-NULL, non-empty text; a raw-column predicate that scans push down."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def suppress_lines(df: DataFrame, text_col: str = "comm",
                   rules: Sequence[tuple[str, str]] = SUPPRESSION_RULES) -> DataFrame:
    """Drop whole lines matched by any suppression rule, and NULL lines."""
    return df.filter(is_visible(F.col(text_col), rules))
