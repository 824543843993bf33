"""Suppression rules: which comment lines must not leave the dispatch floor.

A line is dropped whole when any rule matches anywhere in it; nothing is cut
out of a line.  Rules are Java regular expressions evaluated by Spark's
``rlike`` (an unanchored search), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchboard.settings import SUPPRESSION_RULES


def combined_pattern(rules: Sequence[tuple[str, str]] = SUPPRESSION_RULES) -> str:
    """One alternation of all rules, for engines that take a single pattern."""
    return "|".join(f"(?:{pattern})" for _, pattern in rules)


def is_suppressed(text: Column, rules: Sequence[tuple[str, str]] = SUPPRESSION_RULES) -> Column:
    """True when any rule matches ``text``; NULL for NULL text.

    Each rule is searched on its own: an alternation of all of them is tried anew
    at every character and takes about twice as long.
    """
    return reduce(or_, [text.rlike(pattern) for _, pattern in rules], F.lit(False))


def is_visible(text: Column, rules: Sequence[tuple[str, str]] = SUPPRESSION_RULES) -> Column:
    """True for non-NULL text that no rule matches."""
    return text.isNotNull() & ~is_suppressed(text, rules)


def matching_rules(text: Column, rules: Sequence[tuple[str, str]] = SUPPRESSION_RULES) -> Column:
    """Array of the ids of every rule matching ``text``, in rule order."""
    hits = [F.when(text.rlike(pattern), F.lit(rule_id)) for rule_id, pattern in rules]
    return F.filter(F.array(*hits), lambda r: r.isNotNull())
