"""Ratings against a direct solution, and what a forecast may know."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans.ratings import driver_and_car_ratings, finish_scores, ratings_of, top_ten_forecast, top_ten_forecast_of

RESULTS = "result_id long, race_id long, driver_id long, constructor_id long, grid int, position int"


def test_scores_count_level_cars_half(spark):
    rows = [
        (1, 1, 10, 7, 1, 1), (2, 1, 11, 7, 2, 2), (3, 1, 12, 8, 3, 2), (4, 1, 13, 8, 4, None), (5, 1, 14, None, 5, 4),
        (6, 1, 10, 7, 1, 9),  # a second result of driver 10
        (7, 2, 10, 7, 1, 1), (8, 2, 11, 7, 1, None),  # one car alone
    ]
    found = {tuple(r) for r in finish_scores(spark.createDataFrame(rows, RESULTS)).collect()}
    assert found == {(10, 7, 1.0), (11, 7, 0.25), (12, 8, 0.25)}


def test_ratings_solve_the_least_squares_problem(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 12), rng.randint(1, 5), rng.random()) for _ in range(200)] + [(99, 6, 1.0)]
    keys = sorted({("driver", d) for d, _, _ in rows} | {("team", t) for _, t, _ in rows})
    design = np.array([[k in (("driver", d), ("team", t)) for k in keys] for d, t, _ in rows], float)
    strengths = np.linalg.solve(design.T @ design + 10 * np.eye(len(keys)), design.T @ (np.array([s for _, _, s in rows]) - 0.5))
    found = {(r.kind, r.id): (r.finishes, r.rating) for r in ratings_of(spark.createDataFrame(rows, "driver_id long, constructor_id long, score double")).collect()}
    assert sorted(found) == keys
    for key, strength, n in zip(keys, strengths, design.sum(axis=0), strict=True):
        assert found[key] == (n, pytest.approx(0.5 + strength, abs=1e-9))


def test_no_finish_gives_no_rating(spark):
    assert ratings_of(spark.createDataFrame([], "driver_id long, constructor_id long, score double")).count() == 0


def test_later_outcomes_change_no_chance(spark):
    rng = random.Random(8)
    races = spark.createDataFrame([(r, 2000 + r // 4) for r in range(40)], "race_id long, race_year int")
    rows = [(r * 20 + d, r, d, d // 2 if d else None, d + 1 if d % 7 else None, max(1, d + rng.randint(-4, 4)) if rng.random() < 0.9 else None) for r in range(41) for d in range(20)]
    results = spark.createDataFrame(rows, RESULTS)
    qualifying = results.where("driver_id % 5 <> 0").select("race_id", "driver_id", F.col("grid").alias("position"))
    other = results.withColumn("position", F.when(F.col("race_id") < 32, F.col("position")).otherwise(21 - F.col("driver_id")).cast("int"))
    chances = lambda frame, season=2008: {(r.race_id, r.driver_id): (r.top_ten, r.chance) for r in top_ten_forecast_of(frame, races, qualifying, season).collect()}
    first, second = chances(results), chances(other)
    assert first.keys() == second.keys() == {(r, d) for r in range(32, 40) for d in range(20)}
    assert all(0 <= c <= 1 for _, c in first.values())
    assert max(abs(second[k][1] - c) for k, (_, c) in first.items()) < 1e-6
    assert np.mean([(t - c) ** 2 for t, c in first.values()]) < 0.15
    assert {c for _, c in chances(results, 2000).values()} == {0.5}


def test_feeds_give_ratings_and_useful_forecasts(spark, data_dir):
    ratings = driver_and_car_ratings(spark, f"{data_dir}/sf0.001").toPandas()
    assert not ratings.duplicated(["kind", "id"]).any() and ratings["rating"].between(0, 1).all()
    assert ratings.groupby("kind")["finishes"].sum().nunique() == 1
    # Enough starts to judge: all since 2010.
    starts = top_ten_forecast(spark, f"{data_dir}/sf0.01", 2010).toPandas()
    error = ((starts["chance"] - starts["top_ten"]) ** 2).mean()
    assert len(starts) > 500 and error < 0.95 * starts["top_ten"].var()
