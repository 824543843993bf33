"""Parameters of a refresh cycle, kept in one frozen object."""

from __future__ import annotations

import math
from dataclasses import dataclass

# The suppression rules that hide internal comment lines from readers outside
# the dispatch floor, as (rule id, Java regular expression).  Matching is an
# unanchored, case-sensitive search; `^` in R1 means start of the line.  The
# white-space class of R1 is spelled out so that it means the same in every
# regex engine: space, tab, LF, VT, FF, CR.
SUPPRESSION_RULES: tuple[tuple[str, str], ...] = (
    ("R1", "^[A-Z,/]{3,}([ \\t\\n\\x0B\\f\\r][A-Z]{2,}){0,2}:"),
    ("R2", "[A-Z0-9,^]{3}/"),
    ("R3", "END OF K?DOR RESPONSE"),
    ("R4", "---"),
    ("R5", "10-[0-9]{2}"),
    ("R6", "LICENSE:"),
    ("R7", "\\*\\*\\*"),
    ("R8", "Field Event"),
)


@dataclass(frozen=True)
class BoardSettings:
    """Spans, caps and rules of one refresh.

    ``call_minutes`` is the look-back for the call extract and narratives,
    ``count_minutes`` the look-back for arrived-unit counts and
    ``retention_minutes`` the board lifetime counted from call creation.
    ``broadcast_max_rows`` bounds any side that is broadcast to executors: a
    side is only broadcast after its row count has been measured under it.
    The broadcast sides are narrow call slices (at most about ten columns),
    so the default keeps a broadcast under roughly 100 MB; above it the
    joins shuffle.
    """

    call_minutes: int = 8
    count_minutes: int = 20
    retention_minutes: int = 120
    narrative_cap: int = 4000
    separator: str = " "
    rules: tuple[tuple[str, str], ...] = SUPPRESSION_RULES
    broadcast_max_rows: int = 500_000

    @property
    def lines_needed(self) -> int:
        """Lines that always suffice to fill the capped narrative.

        Every kept line has at least one character, so k lines joined with
        the separator are at least ``k + (k - 1) * len(sep)`` long; the
        smallest k whose text is longer than the cap is enough.
        """
        s = len(self.separator)
        return max(1, math.ceil((self.narrative_cap + 1 + s) / (1 + s)))


DEFAULT_SETTINGS = BoardSettings()
