"""How seasons, teams and stints went: running points, team mates against each
other, pace between pit stops, and ids that no dimension table knows.

The functions named ``..._of`` take DataFrames; the others take a folder of feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.transforms import ASC_NULLS_LAST, first_per_key
from paddock.plans.drops import load_feeds
from paddock.plans.queries import RED_FLAG_MILLISECONDS, lap_milliseconds, reports_loader
from paddock.sources.feeds import FACTS, FEEDS
from paddock.sources.readers import ParquetFeeds


def championship_progress_of(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points after every race entered, and the gap to the lead.

    A driver's sum runs over that driver's races only; the lead is the highest
    sum of each race carried forward, so a season never meets in one task except
    as one row a race."""
    driver, in_order = ["race_year", "driver_name", "driver_nationality"], (F.asc_nulls_last("round"), "race_id")
    scored = race_results.groupBy(*driver, "race_id").agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    scored = scored.join(races.select("race_id", "round").distinct(), "race_id", "left")
    so_far = scored.withColumn("points_so_far", F.sum("points").over(Window.partitionBy(*driver).orderBy(*in_order)))
    best = so_far.groupBy("race_year", "race_id", "round").agg(F.max("points_so_far").alias("best"))
    lead = best.select("race_year", "race_id", F.max("best").over(Window.partitionBy("race_year").orderBy(*in_order)).alias("lead_points"))
    return so_far.join(lead, ["race_year", "race_id"]).select(
        "race_year", "round", "race_id", "driver_name", "driver_nationality", "points_so_far", "lead_points",
        (F.col("lead_points") - F.col("points_so_far")).alias("gap"),
    )


def championship_progress(spark: SparkSession, feeds_dir: str) -> DataFrame:
    loader = reports_loader(spark, feeds_dir)
    return championship_progress_of(loader.table("race_results"), loader.table("races"))


def teammate_duels_of(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two drivers of one team finished ahead of the other.

    A driver without a position is behind one with; two without don't duel.  Both
    sides are dealt by race and team, so the pairs are found where the rows lie."""
    entries = results.select("race_id", "driver_id", "constructor_id", "result_id", "position")
    entered = first_per_key(entries, ["race_id", "driver_id"], [("result_id", ASC_NULLS_LAST), ("position", ASC_NULLS_LAST), ("constructor_id", ASC_NULLS_LAST)])
    side = lambda driver, place: entered.select("race_id", "constructor_id", F.col("driver_id").alias(driver), F.col("position").alias(place))
    pairs = side("driver_id", "own").join(side("rival_id", "other"), ["race_id", "constructor_id"]).where("driver_id < rival_id AND (own IS NOT NULL OR other IS NOT NULL)")
    ahead = lambda a, b: F.count_if((F.col(a) < F.col(b)) | (F.col(a).isNotNull() & F.col(b).isNull()))
    return pairs.join(races.select("race_id", "race_year").distinct(), "race_id").groupBy("race_year", "constructor_id", "driver_id", "rival_id").agg(
        F.count("*").alias("duels"), ahead("own", "other").alias("driver_ahead"), ahead("other", "own").alias("rival_ahead")
    )


def teammate_duels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    loader = load_feeds(spark, feeds_dir, feeds=["results", "races"])
    return teammate_duels_of(loader.table("results"), loader.table("races"))


def stint_pace_of(lap_times: DataFrame, pit_laps: DataFrame) -> DataFrame:
    """Mean lap time and wear, in milliseconds a lap, of every stint.

    Pit laps are counted before each lap of the same car, which needs no join by
    range; a pit lap ends its stint and isn't measured, nor is a red-flag lap.  Rows
    are dealt by car first, so all of this happens where they lie."""
    lap = ["race_id", "driver_id", "lap"]
    laps = lap_times.select(*lap, lap_milliseconds().alias("ms"), F.lit(0).alias("pit"))
    stops = pit_laps.select(*lap).dropna().select(*lap, F.lit(None).cast("long").alias("ms"), F.lit(1).alias("pit"))
    each = laps.union(stops).repartition("race_id", "driver_id").groupBy(*lap).agg(F.max("ms").alias("ms"), F.max("pit").alias("pit"))
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    numbered = each.withColumn("stint", (1 + F.coalesce(F.sum("pit").over(before), F.lit(0))).cast("int"))
    return numbered.where((F.col("pit") == 0) & (F.col("ms") < RED_FLAG_MILLISECONDS)).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.avg("ms").alias("mean_ms"), F.regr_slope(F.col("ms").cast("double"), F.col("lap").cast("double")).alias("wear_ms_per_lap"),
    )


def pit_laps_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Laps that any drop has named as pit laps, also if a later one corrected them."""
    stops = ParquetFeeds(feeds_dir).read_all(spark, FEEDS["pit_stops"])
    return stops.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap")


def stint_pace(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stint_pace_of(load_feeds(spark, feeds_dir, feeds=["lap_times"]).table("lap_times"), pit_laps_of(spark, feeds_dir))


def overtakes_of(lap_times: DataFrame, pit_laps: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """How often cars passed each other on track, by circuit.

    Two cars are compared on each two successive laps that neither stops on.  The
    cars of a lap, as many as are on track, are gathered in one row, and the pairs
    that changed order are counted there without being listed.  A car has one row a
    lap.  Rows are dealt by race once, and every later step finds them together."""
    lap = ["race_id", "driver_id", "lap"]
    laps = lap_times.select(*lap, "position", F.lit(0).alias("pit")).dropna()
    stops = pit_laps.select(*lap).dropna().select(*lap, F.lit(None).cast("int").alias("position"), F.lit(1).alias("pit"))
    each = laps.union(stops).repartition("race_id").groupBy(*lap).agg(F.max("position").alias("position"), F.max("pit").alias("pit"))
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    last = each.where("pit = 0").withColumns({"was": F.lag("position").over(car), "was_lap": F.lag("lap").over(car)})
    orders = last.where("was_lap = lap - 1").groupBy("race_id", "lap").agg(F.collect_list(F.struct("was", "position")).alias("cars"))
    passed = F.transform("cars", lambda x: F.size(F.filter("cars", lambda y: (x["was"] > y["was"]) & (x["position"] < y["position"]))))
    counts = orders.select(
        "race_id", (F.size("cars") * (F.size("cars") - 1) / 2).cast("long").alias("comparisons"), F.aggregate(passed, F.lit(0), lambda a, b: a + b).alias("overtakes")
    ).where("comparisons > 0")
    per_race = counts.groupBy("race_id").agg(F.sum("comparisons").alias("comparisons"), F.sum("overtakes").alias("overtakes"))
    held = per_race.join(races.select("race_id", "circuit_id").distinct(), "race_id").where("circuit_id IS NOT NULL").groupBy("circuit_id").agg(
        F.count("*").alias("races"), F.sum("comparisons").alias("comparisons"), F.sum("overtakes").alias("overtakes")
    )
    named = held.join(circuits.select("circuit_id", F.col("name").alias("circuit_name")).distinct(), "circuit_id", "left")
    return named.select("circuit_id", "circuit_name", "races", "comparisons", "overtakes", (F.col("overtakes") / F.col("comparisons")).alias("pass_rate"))


def overtakes_by_circuit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    loader = load_feeds(spark, feeds_dir, feeds=["lap_times", "races", "circuits"])
    return overtakes_of(loader.table("lap_times"), pit_laps_of(spark, feeds_dir), loader.table("races"), loader.table("circuits"))


#: Which table knows the ids of a column.
KNOWN_BY = {"race_id": "races", "driver_id": "drivers", "constructor_id": "constructors", "circuit_id": "circuits"}


def unknown_ids_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids, null included, that the table they refer to lacks, with their rows.

    Every table is reduced to its different ids before all are checked at once."""
    def ids(name: str) -> DataFrame:
        rows = tables[name]
        columns = [c for c, known_by in KNOWN_BY.items() if c in rows.columns and known_by != name]
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_id")) for c in columns))
        return rows.select(F.inline(pairs)).groupBy("column_name", "missing_id").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "*")

    found = reduce(DataFrame.union, map(ids, [*FACTS, "races"]))
    known = reduce(DataFrame.union, (tables[t].select(F.lit(c).alias("column_name"), F.col(c).alias("missing_id")).distinct() for c, t in KNOWN_BY.items()))
    return found.join(known, ["column_name", "missing_id"], "left_anti").select("table_name", "column_name", "missing_id", "row_count")


def unknown_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    loader = load_feeds(spark, feeds_dir)
    return unknown_ids_of({name: loader.table(name) for name in FEEDS})
