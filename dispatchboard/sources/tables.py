"""Read source tables with a declared schema.

The source system stores NULL text as ``''``, so every string column reads
``''`` as NULL; nothing is trimmed or case-folded.  A column missing from the
input, or of another type, fails the read instead of being filled in.  Every
file is held to that on its own.  A table is opened when it is first needed and
again for each later use, so files added meanwhile are seen.

Filters on the raw columns can be passed as ``where``: they are applied
before the ``''`` conversion so that Parquet and JDBC scans can push them
down.  A ``where`` predicate must treat ``''`` like NULL, which holds for
comparisons with a non-empty literal such as ``ad_ts > '2026...'`` or
``flag = 'T'``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dispatchboard.sources.schemas import BOARD, CALL_STATES, SOURCE_SCHEMAS, TICKS, UNIT_LOG


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, schema: StructType, name: str = "source") -> None:
    """Fail unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def empty_as_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Project the declared columns, turning ``''`` into NULL in text columns."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def clean(raw: DataFrame, schema: StructType, where: Column | None = None,
          name: str = "source") -> DataFrame:
    """Validate ``raw`` against ``schema``, apply ``where``, then read '' as NULL."""
    check_schema(raw, schema, name)
    if where is not None:
        raw = raw.filter(where)
    return empty_as_null(raw, schema)


def open_table(spark: SparkSession, path: str, schema: StructType,
               checked: set[str] | None = None) -> DataFrame:
    """The Parquet files at ``path`` as they stand now, read with ``schema``.

    The footer of each file not yet in ``checked`` is read, several at a time.
    """
    checked = set() if checked is None else checked
    table = spark.read.schema(schema).parquet(path)
    new = [f for f in table.inputFiles() if f not in checked]

    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)), schema, file)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, new))
    checked.update(new)
    return table


def read_table(spark: SparkSession, path: str, schema: StructType,
               where: Column | None = None, name: str | None = None) -> DataFrame:
    """Scan one Parquet table with its declared schema (see module docs)."""
    return clean(open_table(spark, path, schema), schema, where, name or path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Sources:
    """The four raw source tables of a refresh.

    Each is a DataFrame or a function that opens it.  The accessors return the
    cleaned table; ``where`` filters the raw rows before cleaning so that scans
    can push it down.
    """

    raw_calls: DataFrame | Callable[[], DataFrame]
    raw_locations: DataFrame | Callable[[], DataFrame]
    raw_comments: DataFrame | Callable[[], DataFrame]
    raw_unit_history: DataFrame | Callable[[], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(*(partial(open_table, spark, table_path(folder, name), schema, set())
                     for name, schema in SOURCE_SCHEMAS.items()))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str],
                  tables: dict[str, str] | None = None,
                  eid_bounds: tuple[int, int] | None = None,
                  num_partitions: int = 8) -> "Sources":
        """The sources as database tables (``tables`` maps each source name to
        a table name).  With ``eid_bounds`` each table is read in
        ``num_partitions`` parallel slices of the event id; ``where``
        predicates of the accessors reach the database's WHERE clause."""
        names = tables or {n: n for n in SOURCE_SCHEMAS}
        return cls(*(read_jdbc(spark, url, names[n], properties, eid_bounds, num_partitions, schema)
                     for n, schema in SOURCE_SCHEMAS.items()))

    def _read(self, name: str, where: Column | None) -> DataFrame:
        raw = getattr(self, f"raw_{name}")
        return clean(raw() if callable(raw) else raw, SOURCE_SCHEMAS[name], where, name)

    def calls(self, where: Column | None = None) -> DataFrame:
        return self._read("calls", where)

    def locations(self, where: Column | None = None) -> DataFrame:
        return self._read("locations", where)

    def comments(self, where: Column | None = None) -> DataFrame:
        return self._read("comments", where)

    def unit_history(self, where: Column | None = None) -> DataFrame:
        return self._read("unit_history", where)


@dataclass(frozen=True)
class SourceHistory:
    """Source tables that tell from when until when they held each row.

    Locations keep no times, so every address counts at all times; a comment line
    counts from its own stamp on.
    """

    now: Sources
    raw_call_states: Callable[[], DataFrame]
    raw_unit_log: Callable[[], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SourceHistory":
        return cls(Sources.from_folder(spark, folder),
                   partial(open_table, spark, table_path(folder, "call_states"), CALL_STATES, set()),
                   partial(open_table, spark, table_path(folder, "unit_log"), UNIT_LOG, set()))

    def call_states(self, where: Column | None = None) -> DataFrame:
        return clean(self.raw_call_states(), CALL_STATES, where, "call_states")

    def unit_log(self, where: Column | None = None) -> DataFrame:
        return clean(self.raw_unit_log(), UNIT_LOG, where, "unit_log")

    def at(self, time: datetime) -> Sources:
        """The sources as they stood at ``time``."""
        t = F.lit(str(time)).cast("timestamp_ntz")
        held = (F.col("seen_from") <= t) & (F.col("seen_to").isNull() | (F.col("seen_to") > t))
        written = F.col("cdts").isNull() | (F.substring("cdts", 1, 14) <= f"{time:%Y%m%d%H%M%S}")
        return Sources(lambda: self.call_states(held).drop("seen_from", "seen_to"),
                       self.now.raw_locations,
                       lambda: self.now.comments().filter(written),
                       lambda: self.unit_log(F.col("seen_from") <= t).drop("seen_from"))


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored board (17 columns) with '' read as NULL."""
    return read_table(spark, path, BOARD, name="board")


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read the refresh clock: one row per tick with its wall-clock time."""
    return read_table(spark, path, TICKS, name="ticks")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              eid_bounds: tuple[int, int] | None = None, num_partitions: int = 8,
              schema: StructType | None = None) -> DataFrame:
    """Read a table through JDBC, split on ``eid`` when bounds are given.

    With ``schema`` its columns have the declared types, whatever the database calls
    them; whole numbers are decimals in some.
    """
    if schema is not None:
        properties = properties | {"customSchema": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)}
    if eid_bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    lower, upper = eid_bounds
    return spark.read.jdbc(url, table, column="eid", lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)
