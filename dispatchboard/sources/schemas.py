"""Declared schemas of the source tables, the board and the refresh clock."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CALLS = _schema(
    ("eid", LongType()), ("num_1", StringType()), ("ag_id", StringType()),
    ("ad_ts", StringType()), ("udts", StringType()), ("xdts", StringType()),
    ("tycod", StringType()), ("sub_tycod", StringType()), ("esz", IntegerType()),
    ("open_and_curent", StringType()),
)

LOCATIONS = _schema(
    ("eid", LongType()), ("curent", StringType()), ("estnum", StringType()),
    ("edirpre", StringType()), ("efeanme", StringType()), ("efeatyp", StringType()),
    ("xstreet1", StringType()), ("xstreet2", StringType()),
)

COMMENTS = _schema(
    ("eid", LongType()), ("cdts", StringType()), ("lin_grp", IntegerType()),
    ("lin_ord", IntegerType()), ("comm_key", IntegerType()), ("comm", StringType()),
)

UNIT_HISTORY = _schema(
    ("eid", LongType()), ("num_1", StringType()), ("ag_id", StringType()),
    ("unid", StringType()), ("unit_status", StringType()),
)

# Rows of calls and unit statuses with the wall-clock times between which the source held them.
CALL_STATES = StructType(CALLS.fields + [StructField("seen_from", TimestampNTZType(), True),
                                         StructField("seen_to", TimestampNTZType(), True)])
UNIT_LOG = StructType(UNIT_HISTORY.fields + [StructField("seen_from", TimestampNTZType(), True)])

BOARD = _schema(
    ("eid", LongType()), ("ag_id", StringType()), ("tycod", StringType()),
    ("sub_tycod", StringType()), ("ad_ts", StringType()), ("udts", StringType()),
    ("xdts", StringType()), ("num_1", StringType()), ("estnum", StringType()),
    ("edirpre", StringType()), ("efeanme", StringType()), ("efeatyp", StringType()),
    ("xstreet1", StringType()), ("xstreet2", StringType()), ("esz", IntegerType()),
    ("comments", StringType()), ("unit_count", LongType()),
)

TICKS = _schema(("tick_id", LongType()), ("as_of", TimestampNTZType()))

# Call keys that a tick's upsert refused, with their number of different rows.
CONFLICTS = _schema(("tick_id", LongType()), ("as_of", TimestampNTZType()), ("eid", LongType()),
                    ("num_1", StringType()), ("ad_ts", StringType()), ("n_rows", LongType()))

# Column groups of the board.
CALL_KEY = ("eid", "num_1", "ad_ts")
BOARD_COLUMNS = tuple(f.name for f in BOARD.fields)
# The 15 columns the call extract fills: nine from the call, six from the address.
EXTRACT_COLUMNS = BOARD_COLUMNS[:15]
# Columns an upsert overwrites on a matching board row.
UPSERT_COLUMNS = tuple(c for c in EXTRACT_COLUMNS if c not in CALL_KEY)
ADDRESS_COLUMNS = ("estnum", "edirpre", "efeanme", "efeatyp", "xstreet1", "xstreet2")

SOURCE_SCHEMAS = {
    "calls": CALLS,
    "locations": LOCATIONS,
    "comments": COMMENTS,
    "unit_history": UNIT_HISTORY,
}
