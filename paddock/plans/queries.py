"""Ready-to-run jobs over a folder of Parquet feeds.

Each function takes ``(spark, feeds_dir, ...)`` and returns a DataFrame.  The
loading and reporting tables they read are built once per application by
``paddock.plans.drops.load_feeds`` (drop by drop, resumable) and reused by
every later job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import first_word, format_date, second_word, string_concat
from paddock.operators.checks import duplicate_keys, partition_row_counts
from paddock.plans import analysis
from paddock.plans.drops import REPORT_INPUTS, drop_calendar, feed_loader, load_feeds
from paddock.plans.erasure import erase
from paddock.plans.reports import RACE_RESULTS_SCHEMA
from paddock.plans.withdraw import withdraw
from paddock.session import application_root, digest
from paddock.sources.feeds import FACTS, FEEDS
from paddock.sources.readers import ParquetFeeds


# ----------------------------------------------------------------- helpers
def processed_table(spark: SparkSession, feeds_dir: str, table: str, file_date: str | None = None,
               data_source: str = "feed") -> DataFrame:
    """A processed table after drop ``file_date``; only that feed is loaded."""
    return load_feeds(spark, feeds_dir, through=file_date, data_source=data_source, feeds=[table]).table(table)


def reports_loader(spark: SparkSession, feeds_dir: str, file_date: str | None = None):
    """The loader with the reporting tables current through ``file_date``."""
    return load_feeds(spark, feeds_dir, through=file_date, reports_too=True, feeds=REPORT_INPUTS)


def report_table(spark: SparkSession, feeds_dir: str, table: str, file_date: str | None = None) -> DataFrame:
    return reports_loader(spark, feeds_dir, file_date).table(table)


def scratch_folder(spark: SparkSession, what: str) -> str:
    """A fresh folder of this application for a job's own output."""
    return f"{application_root(spark)}/scratch/{what}-{uuid.uuid4().hex[:10]}"


def private_database(spark: SparkSession) -> str:
    """A catalog database private to this application, stored below the
    shared root rather than in the session's default warehouse folder."""
    name = "paddock_" + digest(spark.sparkContext.applicationId)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{application_root(spark)}/catalog/{name}.db'")
    return name


# ------------------------------------------------------------ loading jobs
def ingest_circuits(spark, feeds_dir, file_date=None, data_source="feed"):
    """The circuits table after loading drop ``file_date`` (default: the latest)."""
    return processed_table(spark, feeds_dir, "circuits", file_date, data_source)


def ingest_races(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "races", file_date, data_source)


def ingest_constructors(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "constructors", file_date, data_source)


def ingest_drivers(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "drivers", file_date, data_source)


def ingest_results(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "results", file_date, data_source)


def ingest_pit_stops(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "pit_stops", file_date, data_source)


def ingest_lap_times(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "lap_times", file_date, data_source)


def ingest_qualifying(spark, feeds_dir, file_date=None, data_source="feed"):
    return processed_table(spark, feeds_dir, "qualifying", file_date, data_source)


def _ingest_log(loader) -> DataFrame:
    return loader.steps().filter(F.col("step").startswith("ingest:") & ~F.col("step").endswith(":staged"))


def ingest_drop(spark, feeds_dir, file_date=None):
    """Load every drop up to ``file_date``; one row per processed table with its
    row count and the rows of that drop set aside for null keys."""
    loader = load_feeds(spark, feeds_dir, through=file_date)
    d = file_date or loader.last_drop()
    return (
        _ingest_log(loader)
        .filter(F.col("file_date") == F.lit(d))
        .select("table_name", "row_count", F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"))
    )


def ingest_all_drops(spark, feeds_dir):
    """Build every processed table from empty, drop by drop; one row per table
    and drop with the rows after that drop and the drop's quarantined rows."""
    loader = load_feeds(spark, feeds_dir)
    return _ingest_log(loader).select(
        "table_name", "file_date", "row_count",
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def drop_to_reports(spark, feeds_dir, file_date=None):
    """Load drops and refresh the four reporting tables; row count of every table."""
    loader = load_feeds(spark, feeds_dir, through=file_date, reports_too=True)
    out = None
    for name in list(FEEDS) + ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]:
        part = loader.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def apply_new_drop(spark, feeds_dir, file_date=None):
    """Apply drop ``file_date`` (default: the latest) alone to tables that stand
    at the drop before it, and report what it changed: per table its rows before
    and after, the rows after without an equal one before, and the reverse.
    Where and when a row was loaded doesn't count as a difference."""
    calendar = drop_calendar(spark, feeds_dir)
    d = file_date or calendar[-1]
    loader = feed_loader(spark, feeds_dir, f"changes of {d}")
    with loader.lock:
        earlier = [x for x in calendar if x < d]
        if earlier:
            loader.run(through=earlier[-1], reports=True)
        loader.wh.track_changes = True
        loader.run(through=d, reports=True)
    changes = loader.steps().filter(F.col("step").startswith("changes:") & (F.col("file_date") == d))
    after = F.col("rows_before") + F.col("rows_new") - F.col("rows_gone")
    return changes.select("table_name", "rows_before", after.alias("rows_after"), "rows_new", "rows_gone")


def withdraw_drop(spark, feeds_dir, file_date="2024-05-05"):
    """The driver standings after drop ``file_date`` was taken back out of tables
    that held every drop."""
    loader = feed_loader(spark, feeds_dir, f"without {file_date}")
    with loader.lock:
        withdraw(loader.run(reports=True).wh, file_date)
    return loader.table("driver_standings")


def erase_driver(spark, feeds_dir, driver_id=1):
    """Erase one driver for good from tables that held every drop, and report
    per table what that changed, in the columns of ``apply_new_drop``."""
    loader = feed_loader(spark, feeds_dir, f"without driver {driver_id}")
    with loader.lock:
        return erase(loader.run(reports=True).wh, driver_id)


# ---------------------------------------------------------- reporting jobs
def race_results(spark, feeds_dir, file_date=None):
    return report_table(spark, feeds_dir, "race_results", file_date)


def driver_standings(spark, feeds_dir, file_date=None):
    return report_table(spark, feeds_dir, "driver_standings", file_date)


def constructor_standings(spark, feeds_dir, file_date=None):
    return report_table(spark, feeds_dir, "constructor_standings", file_date)


def calculated_race_results(spark, feeds_dir, file_date=None):
    return report_table(spark, feeds_dir, "calculated_race_results", file_date)


def touched_seasons(spark, feeds_dir):
    """Distinct seasons of each drop's race results batch."""
    loader = reports_loader(spark, feeds_dir)
    wh = loader.wh
    batches = wh.read(wh.batch_path("race_results"), RACE_RESULTS_SCHEMA)
    return batches.select("file_date", "race_year").distinct()


def affected_season_rows(spark, feeds_dir, file_date=None):
    """Every race_results row of the seasons that drop ``file_date`` touched."""
    loader = reports_loader(spark, feeds_dir)
    wh = loader.wh
    d = file_date or loader.last_drop()
    seasons = wh.read_drop(wh.batch_path("race_results"), RACE_RESULTS_SCHEMA, d).select("race_year").distinct()
    return loader.table("race_results").join(seasons, "race_year", "left_semi").select(
        *StructType.fromDDL(RACE_RESULTS_SCHEMA).fieldNames()
    )


def merge_reconcile_counts(spark, feeds_dir):
    """Per drop: qualifying batch rows against calculated_race_results rows after it."""
    loader = reports_loader(spark, feeds_dir)
    return (
        loader.steps()
        .filter(F.col("step") == "report:calculated_race_results")
        .select("file_date", "batch_rows", F.col("row_count").alias("table_rows"))
    )


# ------------------------------------------------------------ analyses
def _calculated(spark, feeds_dir):
    return report_table(spark, feeds_dir, "calculated_race_results")


def driver_career_points(spark, feeds_dir):
    return analysis.driver_career_points(_calculated(spark, feeds_dir))


def dominant_drivers_2001_2010(spark, feeds_dir):
    return analysis.dominant_drivers(_calculated(spark, feeds_dir), 2001, 2010)


def dominant_teams(spark, feeds_dir):
    return analysis.dominant_teams(_calculated(spark, feeds_dir))


def dominant_teams_by_period(spark, feeds_dir):
    return analysis.dominant_teams_by_period(_calculated(spark, feeds_dir), [(2011, 2020), (2001, 2010)])


def driver_dominance_rank(spark, feeds_dir):
    return analysis.driver_dominance_rank(_calculated(spark, feeds_dir))


def team_dominance_rank(spark, feeds_dir):
    return analysis.team_dominance_rank(_calculated(spark, feeds_dir))


def top_drivers_by_year(spark, feeds_dir, k=10):
    return analysis.top_drivers_by_year(_calculated(spark, feeds_dir), k)


def top_teams_by_year(spark, feeds_dir, k=5):
    return analysis.top_teams_by_year(_calculated(spark, feeds_dir), k)


def top10_teams_by_year(spark, feeds_dir):
    return analysis.top_teams_by_year(_calculated(spark, feeds_dir), 10)


# --------------------------------------------------------------- checks
def race_row_counts(spark, feeds_dir):
    """Rows per race in each processed fact table, newest race first."""
    loader = load_feeds(spark, feeds_dir, feeds=FACTS)
    out = None
    for feed in FACTS:
        part = partition_row_counts(loader.table(feed), "race_id").select(
            F.lit(feed).alias("table_name"), "race_id", "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", F.col("race_id").desc())


def duplicate_result_keys(spark, feeds_dir):
    """(race_id, driver_id) pairs found more than once in the processed results."""
    results = processed_table(spark, feeds_dir, "results")
    return duplicate_keys(results, ["race_id", "driver_id"]).orderBy("race_id", F.col("driver_id").desc())


def approx_races_per_driver(spark, feeds_dir, rsd=0.02):
    """Estimated distinct races per driver (HyperLogLog++, relative SD ``rsd``).
    Per-driver sketches merge map-side, so a driver with a third of all rows
    costs one small sketch per task, not a shuffle of its rows."""
    results = processed_table(spark, feeds_dir, "results")
    return (
        results.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.approx_count_distinct("race_id", rsd).cast("bigint").alias("race_count_estimate"))
    )


# ------------------------------------------------------- joins on circuits
def _circuits_below(spark, feeds_dir, max_id=70):
    c = processed_table(spark, feeds_dir, "circuits")
    return c.filter(F.col("circuit_id") < max_id).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )


def _races_of(spark, feeds_dir, year=2019):
    r = processed_table(spark, feeds_dir, "races")
    return r.filter(F.col("race_year") == year).select(
        F.col("circuit_id").alias("race_circuit_id"), "race_id", F.col("name").alias("race_name"), "round"
    )


_PAIR_COLUMNS = ["circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round"]


def _pair(spark, feeds_dir, how):
    c, r = _circuits_below(spark, feeds_dir), _races_of(spark, feeds_dir)
    return c.join(r, c["circuit_id"] == r["race_circuit_id"], how)


def circuits_races_inner(spark, feeds_dir):
    return _pair(spark, feeds_dir, "inner").select(*_PAIR_COLUMNS)


def circuits_races_left(spark, feeds_dir):
    return _pair(spark, feeds_dir, "left").select(*_PAIR_COLUMNS)


def circuits_races_right(spark, feeds_dir):
    return _pair(spark, feeds_dir, "right").select(*_PAIR_COLUMNS)


def circuits_races_full(spark, feeds_dir):
    return _pair(spark, feeds_dir, "full").select(
        "circuit_id", "circuit_name", "location", "country", "race_circuit_id", "race_id", "race_name", "round"
    )


def circuits_with_races(spark, feeds_dir):
    c, r = _circuits_below(spark, feeds_dir), _races_of(spark, feeds_dir)
    return c.join(r, c["circuit_id"] == r["race_circuit_id"], "left_semi")


def circuits_without_races(spark, feeds_dir):
    c, r = _circuits_below(spark, feeds_dir), _races_of(spark, feeds_dir)
    return c.join(r, c["circuit_id"] == r["race_circuit_id"], "left_anti")


def circuits_races_cross(spark, feeds_dir):
    """Every (circuit below id 70, 2019 race) combination.  The product is the
    answer itself, so its size is the product of the two filtered sides; no
    side is forced into a broadcast - Spark broadcasts one only when its
    measured size is under the broadcast threshold."""
    c, r = _circuits_below(spark, feeds_dir), _races_of(spark, feeds_dir)
    return r.crossJoin(c).select(*_PAIR_COLUMNS)


# --------------------------------------------------- standings side by side
def _season_standings(spark, feeds_dir, year):
    st = report_table(spark, feeds_dir, "driver_standings")
    return st.filter(F.col("race_year") == year)


def _suffixed(df: DataFrame, suffix: str, cols) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}_{suffix}") for c in cols])


def standings_2018_vs_2020(spark, feeds_dir, a=2018, b=2020):
    cols = ["driver_name", "driver_nationality", "total_points", "rank"]
    x = _suffixed(_season_standings(spark, feeds_dir, a), str(a), cols)
    y = _suffixed(_season_standings(spark, feeds_dir, b), str(b), cols)
    j = x.join(y, x[f"driver_name_{a}"] == y[f"driver_name_{b}"], "inner")
    return j.select(
        F.col(f"driver_name_{a}").alias("driver_name"),
        f"driver_nationality_{a}", f"total_points_{a}", f"rank_{a}",
        f"driver_nationality_{b}", f"total_points_{b}", f"rank_{b}",
    )


def standings_2018_or_2020(spark, feeds_dir, a=2018, b=2020):
    cols = ["driver_name", "driver_nationality", "total_points", "rank"]
    x = _suffixed(_season_standings(spark, feeds_dir, a), str(a), cols)
    y = _suffixed(_season_standings(spark, feeds_dir, b), str(b), cols)
    return x.join(y, x[f"driver_name_{a}"] == y[f"driver_name_{b}"], "full")


def standings_2018_not_2020(spark, feeds_dir, a=2018, b=2020):
    x = _season_standings(spark, feeds_dir, a)
    y = _season_standings(spark, feeds_dir, b).select(F.col("driver_name").alias("other_name"))
    return x.join(y, x["driver_name"] == y["other_name"], "left_anti").select(
        "race_year", "driver_name", "total_points", "driver_nationality", "rank"
    )


# --------------------------------------------------------- aggregations
def driver_count(spark, feeds_dir):
    return processed_table(spark, feeds_dir, "drivers").agg(F.count(F.lit(1)).alias("driver_count"))


def _season_results(spark, feeds_dir, years):
    rr = report_table(spark, feeds_dir, "race_results")
    return rr.filter(F.col("race_year").isin(list(years)))


def season_race_count(spark, feeds_dir, year=2020):
    return _season_results(spark, feeds_dir, [year]).agg(F.count_distinct("race_id").alias("race_count"))


def driver_season_totals(spark, feeds_dir, driver_name="Tavio Quenmar", year=2020):
    rows = _season_results(spark, feeds_dir, [year]).filter(F.col("driver_name") == F.lit(driver_name))
    return rows.agg(
        F.sum("points").alias("total_points"), F.count_distinct("race_id").alias("number_of_races")
    )


def season_driver_totals(spark, feeds_dir, year=2020):
    return (
        _season_results(spark, feeds_dir, [year])
        .groupBy("driver_name")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_id").alias("number_of_races"))
        .orderBy(F.col("total_points").desc_nulls_last())
    )


def season_points_rank(spark, feeds_dir, years=(2019, 2020)):
    totals = (
        _season_results(spark, feeds_dir, years)
        .groupBy("driver_name", "race_year")
        .agg(F.sum("points").alias("total_points"), F.count_distinct("race_id").alias("number_of_races"))
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w))


def nationality_driver_counts(spark, feeds_dir, more_than=50):
    return (
        processed_table(spark, feeds_dir, "drivers")
        .groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("drivers_count"))
        .filter(F.col("drivers_count") > more_than)
        .orderBy(F.col("drivers_count").desc())
    )


def youngest_by_nationality(spark, feeds_dir):
    """Rank drivers within each nationality from youngest to oldest (null dob
    last; equal dates share a rank and the next skips).

    The rank of a birth date is one plus the number of drivers of the same
    nationality born later, so it is computed on the distinct (nationality,
    dob) pairs - at most one per day per nationality - and joined back: a
    nationality holding a third of all drivers is never sorted row by row."""
    d = processed_table(spark, feeds_dir, "drivers").select("driver_id", "name", "nationality", "dob")
    per_day = d.groupBy("nationality", "dob").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("nationality").orderBy(F.col("dob").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_day.withColumn("age_rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int"))
    joined = d.alias("d").join(
        ranks.alias("r"),
        F.col("d.nationality").eqNullSafe(F.col("r.nationality")) & F.col("d.dob").eqNullSafe(F.col("r.dob")),
    )
    return joined.select("d.driver_id", "d.name", "d.nationality", "d.dob", "r.age_rank").orderBy(
        F.col("nationality").asc_nulls_first(), "age_rank"
    )


# ------------------------------------------------------- scalar functions
def driver_name_parts(spark, feeds_dir):
    d = processed_table(spark, feeds_dir, "drivers")
    return d.select(
        "driver_id", "name", first_word(F.col("name")).alias("first_name"), second_word(F.col("name")).alias("last_name")
    )


def driver_code_label(spark, feeds_dir):
    d = processed_table(spark, feeds_dir, "drivers")
    return d.select("driver_id", string_concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("driver_code"))


def formatted_birth_dates(spark, feeds_dir):
    d = processed_table(spark, feeds_dir, "drivers")
    return d.select("driver_id", "dob", format_date(F.col("dob"), "dd-MM-yyyy").alias("formatted_dob"))


def young_drivers_of_nationality(spark, feeds_dir, nationality=None, born_from="1990-01-01"):
    """Drivers of one nationality born on or after ``born_from``, youngest
    first.  Without a nationality, that of driver 1 is used, looked up by a
    semi join rather than fetched to the driver program."""
    d = processed_table(spark, feeds_dir, "drivers")
    if nationality is None:
        wanted = d.filter(F.col("driver_id") == 1).select("nationality")
        d = d.join(wanted, "nationality", "left_semi")
    else:
        d = d.filter(F.col("nationality") == F.lit(nationality))
    return (
        d.filter(F.col("dob") >= F.lit(born_from).cast("date"))
        .select("driver_id", "driver_ref", "number", "code", "name", "nationality", "dob")
        .orderBy(F.col("dob").desc())
    )


def early_rounds_2019(spark, feeds_dir, year=2019, max_round=5):
    r = processed_table(spark, feeds_dir, "races")
    return r.filter((F.col("race_year") == year) & (F.col("round") <= max_round))


# ------------------------------------------------------ lap and stop timing
def lap_milliseconds():
    """A lap's time; where only its ``m:ss.fff`` text was delivered, from that."""
    return F.coalesce("milliseconds", F.round(stop_seconds(F.col("time")) * 1000).cast("long"))


def fastest_laps(spark, feeds_dir):
    """Per race, the fastest timed lap with its driver; equal best times all
    appear.  The minimum per race is an aggregate (combined map-side), then
    the laps at that time are found with a join, so a race or driver holding
    many rows is never gathered in one task."""
    laps = processed_table(spark, feeds_dir, "lap_times").withColumn("milliseconds", lap_milliseconds())
    laps = laps.filter(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"], "left_semi").select(
        "race_id", "driver_id", "lap", "time", "milliseconds"
    )


def driver_season_laps(spark, feeds_dir):
    """Per driver and season: laps timed, best and mean lap time.  The season
    comes from the races table; the aggregate combines map-side, so the
    driver with a tenth of all laps is reduced before the shuffle."""
    laps = load_feeds(spark, feeds_dir, feeds=["lap_times", "races"])
    lt = laps.table("lap_times").select("race_id", "driver_id", lap_milliseconds().alias("milliseconds"))
    races = laps.table("races").select("race_id", "race_year")
    return (
        lt.join(races, "race_id")
        .groupBy("driver_id", "race_year")
        .agg(
            F.count("milliseconds").alias("laps"),
            F.min("milliseconds").alias("best_milliseconds"),
            F.avg("milliseconds").alias("mean_milliseconds"),
        )
    )


def stop_seconds(duration):
    """Seconds of a pit-stop duration written as ``22.792`` or ``m:ss.fff``;
    null for anything else."""
    parts = F.split(duration, ":")
    minutes_form = parts.getItem(0).try_cast("double") * 60 + parts.getItem(1).try_cast("double")
    return F.when(F.size(parts) == 2, minutes_form).when(F.size(parts) == 1, duration.try_cast("double"))


def pit_stop_summary(spark, feeds_dir):
    """Per race and driver: number of stops and their total duration in seconds."""
    stops = processed_table(spark, feeds_dir, "pit_stops")
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(stop_seconds(F.col("duration"))).alias("total_seconds"),
    )


def qualifying_to_finish(spark, feeds_dir):
    """Per driver and season the mean number of places gained from qualifying
    to the finish, over races with both positions."""
    tables = load_feeds(spark, feeds_dir, feeds=["qualifying", "results", "races"])
    pair = ["race_id", "driver_id"]
    started = tables.table("qualifying").groupBy(*pair).agg(F.min_by("position", "qualify_id").alias("started"))
    finished = tables.table("results").groupBy(*pair).agg(F.min_by("position", "result_id").alias("finished"))
    races = tables.table("races").select("race_id", "race_year").distinct()
    return (
        started.join(finished, pair).where("started is not null and finished is not null").join(races, "race_id")
        .groupBy("race_year", "driver_id")
        .agg(F.count(F.lit(1)).alias("races"), F.avg(F.col("started") - F.col("finished")).alias("mean_gain"))
    )


# Laps this long were run under a red flag.
RED_FLAG_MILLISECONDS = 600_000


def lap_time_spread(spark, feeds_dir):
    """Per race and driver the median and the quartile range of lap times,
    without pit and red-flag laps, with the driver's team in that race.  A pit
    lap counts as one whichever drop reported it."""
    tables = load_feeds(spark, feeds_dir, feeds=["lap_times", "results", "constructors"])
    pair = ["race_id", "driver_id"]
    stops = ParquetFeeds(feeds_dir).read_all(spark, FEEDS["pit_stops"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap"
    )
    laps = tables.table("lap_times").select(*pair, "lap", lap_milliseconds().alias("ms"))
    laps = laps.where(F.col("ms") < RED_FLAG_MILLISECONDS).join(stops, [*pair, "lap"], "left_anti")
    quartiles = F.percentile("ms", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    paces = laps.groupBy(*pair).agg(F.count(F.lit(1)).alias("laps"), quartiles.alias("q"))
    entries = tables.table("results").groupBy(*pair).agg(F.min_by("constructor_id", "result_id").alias("constructor_id"))
    teams = tables.table("constructors").select("constructor_id", F.col("name").alias("team")).dropDuplicates(["constructor_id"])
    return paces.join(entries.join(teams, "constructor_id"), pair, "left").select(
        *pair, "team", "laps", F.col("q")[1].alias("median_ms"), (F.col("q")[2] - F.col("q")[0]).alias("spread_ms")
    )
