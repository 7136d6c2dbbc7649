"""Who is good and who is likely to do well: strengths of drivers and cars told
apart, and the chance of a top-ten finish before the start.

The functions named ``..._of`` take DataFrames; the others take a folder of feeds.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.transforms import ASC_NULLS_LAST, first_per_key
from paddock.plans.drops import load_feeds
from paddock.plans.queries import scratch_folder

#: What a squared strength costs; larger values pull strengths of few finishes to the middle.
PENALTY = 10.0
#: Average entries that a driver's or team's record is filled up with.
PRIOR_ENTRIES = 10.0


def entries_of(results: DataFrame) -> DataFrame:
    """One row a race and driver: of several, the one with the lowest result id."""
    columns = ("constructor_id", "grid", "position")
    return first_per_key(results.select("race_id", "driver_id", "result_id", *columns), ["race_id", "driver_id"], [(c, ASC_NULLS_LAST) for c in ("result_id", *columns)])


def finish_scores(results: DataFrame) -> DataFrame:
    """(driver_id, constructor_id, score) of every car that finished with others:
    the share of the others behind it, level ones counting half."""
    finishes = entries_of(results).where("position IS NOT NULL AND constructor_id IS NOT NULL AND driver_id IS NOT NULL")
    race = Window.partitionBy("race_id")
    behind = F.count("*").over(race) - F.count("*").over(race.orderBy("position").rangeBetween(Window.unboundedPreceding, 0))
    level = F.count("*").over(Window.partitionBy("race_id", "position")) - 1
    scored = finishes.select("driver_id", "constructor_id", behind.alias("behind"), level.alias("level"), (F.count("*").over(race) - 1).alias("others"))
    return scored.where("others > 0").select("driver_id", "constructor_id", ((F.col("behind") + F.col("level") / 2) / F.col("others")).alias("score"))


def ratings_of(finishes: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(kind, id, finishes, rating): the strengths that together explain the
    scores best, in the sense of least squares with a penalty on each strength.

    Drivers drop out of the equations, as each depends on the teams driven for
    alone.  What is left has one unknown a team, and only sums by pairs of teams
    leave the cluster: their number does not grow with races or drivers.
    """
    spark = finishes.sparkSession
    path = scratch_folder(spark, "driver-team-scores")
    finishes.groupBy("driver_id", "constructor_id").agg(F.count("*").alias("n"), F.sum(F.col("score") - 0.5).alias("s")).write.parquet(path)
    together = spark.read.parquet(path)
    totals = together.groupBy("driver_id").agg(F.sum("n").alias("driver_n"), F.sum("s").alias("driver_s"))
    share = F.col("n") / (F.col("driver_n") + penalty)
    driven = together.join(totals, "driver_id")

    own = driven.groupBy("constructor_id").agg(F.sum("n").alias("n"), F.sum(F.col("s") - share * F.col("driver_s")).alias("s")).orderBy("constructor_id").collect()
    other = together.select("driver_id", F.col("constructor_id").alias("other_id"), F.col("n").alias("other_n"))
    shared = driven.join(other, "driver_id").groupBy("constructor_id", "other_id").agg(F.sum(share * F.col("other_n")).alias("w")).collect()
    place = {r["constructor_id"]: i for i, r in enumerate(own)}
    equations = np.diag([r["n"] + penalty for r in own]) if own else np.zeros((0, 0))
    for r in shared:
        equations[place[r["constructor_id"]], place[r["other_id"]]] -= r["w"]
    strengths = np.linalg.solve(equations, np.array([r["s"] for r in own])).tolist()

    rows = [(r["constructor_id"], r["n"], s) for r, s in zip(own, strengths, strict=True)]
    teams = spark.createDataFrame(rows, "constructor_id long, finishes long, strength double")
    left = F.sum(F.col("s") - F.col("n") * F.col("strength")) / (F.sum("n") + penalty)
    drivers = together.join(teams, "constructor_id").groupBy("driver_id").agg(F.sum("n").alias("finishes"), left.alias("strength"))
    kind = lambda name, key, frame: frame.select(F.lit(name).alias("kind"), F.col(key).alias("id"), "finishes", (0.5 + F.col("strength")).alias("rating"))
    return kind("driver", "driver_id", drivers).union(kind("team", "constructor_id", teams))


def driver_and_car_ratings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ratings of all drivers and teams over all seasons, with their names."""
    loader = load_feeds(spark, feeds_dir, feeds=["results", "drivers", "constructors"])
    named = lambda kind, table, key: loader.table(table).groupBy(F.col(key).alias("id")).agg(F.min("name").alias("name")).withColumn("kind", F.lit(kind))
    names = named("driver", "drivers", "driver_id").unionByName(named("team", "constructors", "constructor_id"))
    return ratings_of(finish_scores(loader.table("results"))).join(names, ["kind", "id"], "left").select("kind", "id", "name", "finishes", "rating")


def _record(entries: DataFrame, key: str, share: float) -> DataFrame:
    """(key, race_year, <key>_record): top tens a start in the seasons before,
    as far as outcomes are known."""
    seasons = entries.where(F.col(key).isNotNull()).groupBy(key, "race_year").agg(F.count("known").alias("starts"), F.sum(F.coalesce("known", F.lit(0))).alias("tops"))
    before = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return seasons.select(key, "race_year", ((so_far("tops") + share * PRIOR_ENTRIES) / (so_far("starts") + PRIOR_ENTRIES)).alias(f"{key}_record"))


def _place_features(place: str) -> list[Column]:
    """A starting place as numbers; a missing one, or 0 for the pit lane, has its own."""
    known = F.col(place) > 0
    of = lambda value: F.when(known, value).otherwise(0.0)
    return [F.when(known, 0.0).otherwise(1.0), of(F.col(place) / 10.0), of(F.log(F.col(place).cast("double"))), of((F.col(place) <= 10).cast("double"))]


def top_ten_forecast_of(results: DataFrame, races: DataFrame, qualifying: DataFrame, season: int) -> DataFrame:
    """The chance of a top-ten finish for every start since ``season``.

    A logistic regression learns from all earlier seasons how starting places and
    the records of driver and team go with the outcome.  Records count only
    seasons before the start's own, so what is learned from is what a forecast
    has.  Outcomes since ``season`` are never read for it.  Without any earlier
    start every chance is one half.
    """
    years = races.where("race_year IS NOT NULL").groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    qualified = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualified"))
    top = F.coalesce(F.col("position").between(1, 10), F.lit(False))
    entries = entries_of(results).join(years, "race_id").join(qualified, ["race_id", "driver_id"], "left").withColumn("top_ten", top)
    entries = entries.withColumn("known", F.when(F.col("race_year") < season, F.col("top_ten").cast("int")))
    answer = lambda frame, chance: frame.where(F.col("race_year") >= season).select("race_id", "driver_id", "race_year", "top_ten", chance.alias("chance"))
    share = entries.agg(F.avg("known")).first()[0]
    if share is None or share in (0.0, 1.0):
        return answer(entries, F.lit(0.5 if share is None else share))

    rows = reduce(lambda frame, key: frame.join(_record(entries, key, share), [key, "race_year"], "left"), ("driver_id", "constructor_id"), entries)
    records = [F.coalesce(f"{key}_record", F.lit(share)) for key in ("driver_id", "constructor_id")]
    features = [*_place_features("grid"), *_place_features("qualified"), *records]
    names = [f"x{i}" for i in range(len(features))]
    path = scratch_folder(results.sparkSession, "top-ten-features")
    rows.select("race_id", "driver_id", "race_year", "top_ten", "known", *(x.alias(n) for x, n in zip(features, names, strict=True))).write.parquet(path)
    rows = results.sparkSession.read.parquet(path)
    learned = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("known IS NOT NULL"))
    model = LogisticRegression(labelCol="known", regParam=1e-4, tol=1e-12, maxIter=200).fit(learned)
    score = reduce(add, (F.col(n) * float(w) for n, w in zip(names, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return answer(rows, 1 / (1 + F.exp(-score)))


def top_ten_forecast(spark: SparkSession, feeds_dir: str, season: int = 2020) -> DataFrame:
    loader = load_feeds(spark, feeds_dir, feeds=["results", "races", "qualifying"])
    return top_ten_forecast_of(loader.table("results"), loader.table("races"), loader.table("qualifying"), season)
