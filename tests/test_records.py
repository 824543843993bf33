"""Call records and busy units against plain versions."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from dispatchboard.plans.records import CallArchive, call_records
from dispatchboard.plans.workload import busy_units, peak_sums

START = datetime(2026, 2, 3, 8)


def test_peaks_of_many_changes_within_a_second(spark):
    changes = spark.range(4000).selectExpr(
        "concat('A', id % 2) AS ag_id", "timestamp_ntz'2026-02-03 01:00:00' AS hour", "hash(id) % 3 AS step",
        "timestamp_ntz'2026-02-03 01:00:00' + make_dt_interval(0, 0, 0, cast(pmod(hash(id, 5), 36001) * 0.1 AS decimal(18, 6))) AS at",
    ).groupBy("ag_id", "hour", "at").agg(F.sum("step").alias("step"))
    running = {}
    for row in sorted(changes.collect(), key=lambda r: r["at"]):
        running.setdefault(row.ag_id, [0]).append(running.get(row.ag_id, [0])[-1] + row.step)
    assert {r.ag_id: r.peak for r in peak_sums(changes).collect()} == {a: max(sums[1:]) for a, sums in running.items()}
