"""Form analyses and the id check on hand-written rows."""

import re

from paddock.plans.race_form import championship_progress_of, overtakes_of, stint_pace_of, teammate_duels_of, unknown_ids_of
from paddock.sources.feeds import FACTS


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_points_run_up_and_the_lead_is_carried_forward(spark):
    races = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "race_id long, round int")
    results = [(2020, 2, "Ann", "X", 10.0), (2020, 2, "Bo", None, 4.0), (2020, 1, "Bo", None, 2.0), (2020, 1, "Bo", None, 1.0), (2020, 3, "Ann", "X", None), (2021, 9, None, None, 5.0)]
    found = championship_progress_of(spark.createDataFrame(results, "race_year int, race_id long, driver_name string, driver_nationality string, points double"), races)
    assert rows(found) == sorted([
        (2020, 1, 2, "Ann", "X", 10.0, 10.0, 0.0), (2020, 1, 2, "Bo", None, 4.0, 10.0, 6.0), (2020, 2, 1, "Bo", None, 7.0, 10.0, 3.0),
        (2020, None, 3, "Ann", "X", 10.0, 10.0, 0.0), (2021, None, 9, None, None, 5.0, 5.0, 0.0),
    ], key=repr)


def test_duels_of_three_cars_and_of_cars_without_a_place(spark):
    races = spark.createDataFrame([(1, 2020), (2, 2020)], "race_id long, race_year int")
    results = [
        (1, 1, 10, 7, 1), (2, 1, 11, 7, 5), (3, 1, 12, 7, None), (4, 1, 13, 7, None),  # one team of four
        (5, 2, 10, 7, 3), (6, 2, 11, 7, 3), (9, 2, 11, 7, 1),  # equal places; only the lowest result counts
        (7, 2, 14, None, 1), (8, 2, 15, None, 2), (10, 9, 10, 7, 1), (11, 9, 11, 7, 2),  # no team; no such race
    ]
    found = teammate_duels_of(spark.createDataFrame(results, "result_id long, race_id long, driver_id long, constructor_id long, position int"), races)
    assert rows(found) == [
        (2020, 7, 10, 11, 2, 1, 0), (2020, 7, 10, 12, 1, 1, 0), (2020, 7, 10, 13, 1, 1, 0), (2020, 7, 11, 12, 1, 1, 0), (2020, 7, 11, 13, 1, 1, 0),
    ]


def test_stints_end_with_their_pit_lap(spark):
    laps = [(1, 1, 1, None, "1:40.0"), (1, 1, 2, 101000, None), (1, 1, 3, 125000, None), (1, 1, 5, 99000, None), (1, 1, 6, None, "\\N"), (1, 1, 8, 700000, None), (1, 2, 1, 90000, None)]
    # Lap 3 is named twice; lap 4 has no time, but its stop counts.
    pits = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 1, 4), (None, 1, 2), (1, 2, None)], "race_id long, driver_id long, lap int")
    found = stint_pace_of(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds long, time string"), pits)
    assert rows(found) == [(1, 1, 1, 1, 2, 2, 100500.0, 1000.0), (1, 1, 3, 5, 5, 1, 99000.0, None), (1, 2, 1, 1, 1, 1, 90000.0, None)]
    plan, _, _ = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")
    assert plan.count("Exchange hashpartitioning") == 1  # laps are shuffled once


def test_passes_count_between_laps_that_neither_car_stops_on(spark):
    laps = [
        (1, 1, 1, 1), (1, 2, 1, 2), (1, 3, 1, 3), (1, 1, 2, 2), (1, 2, 2, 1), (1, 3, 2, 3),  # 2 passes 1
        (1, 1, 3, 1), (1, 2, 3, 3), (1, 3, 3, 2), (1, 1, 4, 2), (1, 3, 4, 1),  # 2 stops on lap 3; 1 passes nobody, 3 passes 1
        (1, 1, 5, None), (1, 3, 5, 1), (1, 1, 6, 1), (1, 3, 6, 2),  # no place on lap 5
    ]
    pits = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (None, 1, 2)], "race_id long, driver_id long, lap int")
    races = spark.createDataFrame([(1, 7), (2, 7)], "race_id long, circuit_id long")
    circuits = spark.createDataFrame([(7, "Ring")], "circuit_id long, name string")
    found = overtakes_of(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int"), pits, races, circuits)
    assert rows(found) == [(7, "Ring", 1, 5, 2, 0.4)]
    # Laps are dealt by race alone, once, and not again by car or lap.
    assert not re.search(r"Exchange hashpartitioning\(race_id#\d+L, (driver_id|lap)#", found._jdf.queryExecution().executedPlan().toString())


def test_unknown_ids_count_under_every_column(spark):
    known = {"races": "race_id long, circuit_id long", "drivers": "driver_id long", "constructors": "constructor_id long", "circuits": "circuit_id long"}
    held = {"races": [(1, 5), (2, 6), (3, None)], "drivers": [(1,)], "constructors": [(1,)], "circuits": [(5,)]}
    tables = {name: spark.createDataFrame(held[name], schema) for name, schema in known.items()}
    for name in FACTS:
        team = name in ("results", "qualifying")
        tables[name] = spark.createDataFrame([], "race_id long, driver_id long" + (", constructor_id long" if team else ""))
    tables["results"] = spark.createDataFrame([(1, 1, 1), (9, 8, 1), (9, 1, None), (1, 1, None)], "race_id long, driver_id long, constructor_id long")
    assert rows(unknown_ids_of(tables)) == [
        ("races", "circuit_id", 6, 1), ("races", "circuit_id", None, 1),
        ("results", "constructor_id", None, 2), ("results", "driver_id", 8, 1), ("results", "race_id", 9, 2),
    ]
