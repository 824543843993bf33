"""Approximate counts against exact ones."""

from pyspark.sql import functions as F

from dispatchboard import jobs


def test_approx_units_by_agency_within_ten_percent(spark, sf001):
    exact = {r.ag_id: r.n for r in jobs.arrived_unit_rows(spark, sf001)
             .filter("unid IS NOT NULL").groupBy("ag_id")
             .agg(F.count_distinct("unid").alias("n")).collect()}
    approx = {r.ag_id: r.units for r in jobs.approx_units_by_agency(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for ag, n in exact.items():
        assert abs(approx[ag] - n) <= 0.1 * n, ag


def test_approx_units_per_event_error_bounds(spark, sf001):
    exact = {r.eid: r.unit_count for r in jobs.units_arrived_per_event(spark, sf001).collect()}
    approx = {r.eid: r.unit_count for r in jobs.approx_units_per_event(spark, sf001).collect()}
    assert set(approx) == set(exact)
    close = 0
    for eid, n in exact.items():
        if n == 0:
            assert approx[eid] == 0
            close += 1
            continue
        err = abs(approx[eid] - n) / n
        assert err <= 0.3, eid
        close += err <= 0.1
    assert close >= 0.95 * len(exact)
