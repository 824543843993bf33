"""Building blocks of the DuckDB reference queries kept beside each job.

The reference queries restate what a job returns in plain SQL over the raw
tables (registered as views under their names), so tests can compare the
Spark plan with an independent engine.  Parameters are ``string.Template``
fields such as ``$cut_8m``; :func:`render` fills them for one ``as_of``.
"""

from __future__ import annotations

from string import Template

from pyspark.sql.types import StringType

from dispatchboard.functions.rules import combined_pattern
from dispatchboard.functions.stamps import as_datetime, cutoff_stamp
from dispatchboard.sources.schemas import BOARD, SOURCE_SCHEMAS


def _clean_select(table: str, schema) -> str:
    cols = [f"NULLIF({f.name}, '') AS {f.name}" if isinstance(f.dataType, StringType)
            else f.name for f in schema.fields]
    return f"SELECT {', '.join(cols)} FROM {table}"


CLEAN_CTES = ",\n".join(
    [f"{name}_c AS ({_clean_select(name, schema)})" for name, schema in SOURCE_SCHEMAS.items()]
    + [f"board_c AS ({_clean_select('board', BOARD)})"]
)

# Rules as one RE2 alternation; the same text Spark evaluates.
RULES_REGEX = combined_pattern().replace("'", "''")

VISIBLE_LINES = (
    "SELECT * FROM comments_c WHERE comm_key = 0 AND comm IS NOT NULL "
    f"AND NOT regexp_matches(comm, '{RULES_REGEX}')"
)

NARRATIVE_ORDER = "cdts NULLS LAST, lin_grp NULLS LAST, lin_ord NULLS LAST, comm"


def parameters(as_of) -> dict[str, str]:
    t = as_datetime(as_of)
    return {
        "as_of": t.strftime("%Y-%m-%d %H:%M:%S"),
        "as_of_stamp": t.strftime("%Y%m%d%H%M%S"),
        "cut_8m": cutoff_stamp(t, 8),
        "cut_20m": cutoff_stamp(t, 20),
        "cut_2h": cutoff_stamp(t, 120),
    }


def render(sql: str, as_of=None) -> str:
    """Fill the ``$`` parameters of a reference query for ``as_of``."""
    values = parameters(as_of) if as_of is not None else {}
    return Template(sql).substitute(values)
