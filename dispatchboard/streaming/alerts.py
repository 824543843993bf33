"""Report calls that need attention, once each, while the board stream runs."""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchboard.plans.live import HAS_KEY
from dispatchboard.session import complete_folders
from dispatchboard.sources.schemas import CALL_KEY
from dispatchboard.sources.store import BoardStore

ALERTS = "eid bigint, num_1 string, ad_ts string, reason string, tick_id bigint"


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alerts_in(ranges: DataFrame, min_units: int, phrases: Sequence[str]) -> DataFrame:
    """The first version at which each call gives each reason, among rows with version ranges."""
    told = F.lit(False)
    for phrase in phrases:
        told |= _folded(F.col("comments")).contains(_folded(F.lit(phrase)))
    reasons = F.array(F.when(F.col("unit_count") >= min_units, "units"), F.when(told, "phrase"))
    return (ranges.filter(HAS_KEY).select(*CALL_KEY, "from_version", F.explode(F.array_compact(reasons)).alias("reason"))
            .groupBy(*CALL_KEY, "reason").agg(F.min("from_version").alias("tick_id")))


class AlertLog:
    """Alerts below ``root``, one folder for each committed run of board versions.

    A call gives each reason once: alerts of earlier versions are left out.  Versions whose
    alerts are written are passed over, so a batch that is tried again repeats none.
    """

    def __init__(self, root: str, min_units: int, phrases: Sequence[str]):
        self.root, self.min_units, self.phrases = root, min_units, phrases

    def read(self, store: BoardStore) -> DataFrame:
        paths = [f"{self.root}/{name}" for name in complete_folders(store.spark, self.root)]
        return store.spark.read.schema(ALERTS).parquet(*paths) if paths else store.spark.createDataFrame([], ALERTS)

    def catch_up(self, store: BoardStore) -> None:
        """Write the alerts of all versions that have none yet."""
        done = {name.split("-")[0] for name in complete_folders(store.spark, self.root)}
        for segment in store.segments():
            if segment.token not in done:
                found = alerts_in(store.read_ranges([segment]), self.min_units, self.phrases)
                new = found.join(self.read(store), [*CALL_KEY, "reason"], "left_anti")
                new.write.parquet(f"{self.root}/{segment.token}-{uuid.uuid4().hex[:10]}")
