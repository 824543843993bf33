"""Narrative text: order lines, join them and cap the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order of a call's narrative: by stamp, line group and line order, ascending
# with NULLs last; ties are broken by the text's code points so the result
# does not depend on input order.
LINE_ORDER = ("cdts", "lin_grp", "lin_ord")


def line_sort_struct(prefix: str = "") -> Column:
    """Struct whose natural ordering is the narrative order of a line.

    Each sort key is preceded by its NULL flag (false sorts first), which puts
    NULLs last inside ``array_sort``/``sort_array``.
    """
    fields = []
    for name in LINE_ORDER:
        c = F.col(prefix + name)
        fields += [c.isNull().alias(f"{name}_null"), c.alias(name)]
    fields.append(F.col(prefix + "comm").alias("comm"))
    return F.struct(*fields)


def line_order_columns() -> list[Column]:
    """The narrative order as sort expressions for windows and sorts."""
    return [F.col(n).asc_nulls_last() for n in LINE_ORDER] + [F.col("comm").asc()]


def ordered_texts(collected: Column) -> Column:
    """Sort an array of :func:`line_sort_struct` values and keep the texts."""
    return F.transform(F.sort_array(collected), lambda s: s["comm"])


def repeat_each(texts: Column, copies: Column, needed: int | None = None) -> Column:
    """Repeat every element ``copies`` times in place: [a, b] x2 -> [a, a, b, b].

    When only the first ``needed`` elements of the result matter, no more than
    twice as many are built, however large ``copies`` is.
    """
    if needed is not None:
        texts = F.slice(texts, F.lit(1), F.ceil(F.lit(needed) / copies).cast("int"))
        copies = F.least(copies, F.lit(needed))
    return F.flatten(F.transform(texts, lambda t: F.array_repeat(t, copies.cast("int"))))


def cap_text(text: Column, cap: int) -> Column:
    """First ``cap`` characters (code points); may cut inside a word."""
    return F.substring(text, 1, cap)


def join_lines(texts: Column, separator: str, cap: int | None = None,
               max_lines: int | None = None) -> Column:
    """Join ordered texts with ``separator`` and cut to ``cap`` characters.

    ``max_lines`` may bound the array first when it is known to be enough
    to fill the cap.
    """
    if max_lines is not None:
        texts = F.slice(texts, 1, max_lines)
    joined = F.array_join(texts, separator)
    return cap_text(joined, cap) if cap is not None else joined
