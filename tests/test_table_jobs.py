"""Jobs without reference SQL, checked against brute-force versions."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import queries as q
from paddock.plans.drops import drop_calendar
from paddock.sources.feeds import FEEDS


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approximate_races_per_driver_is_within_bounds(spark, sf):
    results = q.ingest_results(spark, sf)
    exact = {r[0]: r[1] for r in results.filter("driver_id IS NOT NULL").groupBy("driver_id")
             .agg(F.count_distinct("race_id")).collect()}
    est = {r[0]: r[1] for r in q.approx_races_per_driver(spark, sf).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[d] - exact[d]) / max(exact[d], 1) for d in exact)
    assert errors[-1] <= 0.15
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_ingest_counts_add_up(spark, sf):
    per_drop = q.ingest_all_drops(spark, sf)
    assert per_drop.count() == 8 * len(drop_calendar(spark, sf))
    last = {r["table_name"]: r["row_count"] for r in q.ingest_drop(spark, sf).collect()}
    assert set(last) == set(FEEDS)
    by_race = {r[0]: r[1] for r in q.race_row_counts(spark, sf).groupBy("table_name").agg(F.sum("row_count")).collect()}
    for feed in ("results", "pit_stops", "lap_times", "qualifying"):
        assert by_race[feed] == last[feed]
    reports = {r["table_name"]: r["row_count"] for r in q.drop_to_reports(spark, sf).collect()}
    assert len(reports) == 12 and reports["results"] == last["results"]
