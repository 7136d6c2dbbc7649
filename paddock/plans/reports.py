"""Reporting tables, maintained drop by drop.

* ``race_results`` - each drop's results joined to that drop's race, circuit,
  driver and team snapshots, upserted by (driver_name, race_id) into a table
  laid out by season.
* ``driver_standings`` / ``constructor_standings`` - for every season the
  drop touched, the whole season is recomputed from race_results and its
  partition replaced; other seasons keep their files.
* ``calculated_race_results`` - top-ten finishes scored ``11 - position``,
  merged column by column on (driver_id, race_id); a re-delivered finish that
  no longer qualifies is removed.

The pure functions (``join_race_results``, ``standings``, ...) take and
return DataFrames and are shared with the streaming and one-shot paths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import count_when, position_score
from paddock.operators.changes import upsert_columns
from paddock.operators.transforms import ASC_NULLS_FIRST, ASC_NULLS_LAST, first_per_key, rows_in_partitions, touched_partition_values
from paddock.plans.warehouse import Warehouse
from paddock.sinks.writers import (
    overwrite_partitions,
    write_partitioned,
    write_path,
)
from paddock.sources.feeds import PROCESSED_SCHEMAS, ddl_columns

RACE_RESULTS_SCHEMA = (
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
    "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
    "race_time STRING, fastest_lap INT, points DOUBLE, position INT, file_date STRING, "
    "created_date TIMESTAMP"
)
DRIVER_STANDINGS_SCHEMA = (
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
    "wins BIGINT, rank INT"
)
CONSTRUCTOR_STANDINGS_SCHEMA = "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"
CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points DOUBLE, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP"
)
CALCULATED_BATCH_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points DOUBLE, file_date STRING"
)

REPORT_SCHEMAS = {
    "race_results": RACE_RESULTS_SCHEMA,
    "driver_standings": DRIVER_STANDINGS_SCHEMA,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SCHEMA,
    "calculated_race_results": CALCULATED_SCHEMA,
}
REPORTS = tuple(REPORT_SCHEMAS)


# ---------------------------------------------------------------- pure steps
def _on(key: str, by_drop: bool) -> list[str]:
    return [key, "file_date"] if by_drop else [key]


def join_race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    file_date: Column | None,
    now: Column | None = None,
) -> DataFrame:
    """Denormalize results (processed columns) with the dimension snapshots.

    Inner joins on ids: a result with an unknown race, circuit, driver or team
    is left out.  With ``file_date=None`` the inputs hold several drops and
    every join also matches the drop, so each result meets the snapshots of
    the drop that delivered it.  The fact side goes first; the dimension
    sides are small per drop and Spark broadcasts them when their measured
    size allows.  Races come last: theirs are the widest columns, and rows
    dealt by race are where ``race_results_batch`` needs them."""
    by_drop = file_date is None
    extra = ["file_date"] if by_drop else []
    r = results.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "time", "fastest_lap", "points", "position",
        *extra,
    )
    ra = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        "circuit_id", *extra,
    )
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *extra)
    dr = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
        *extra,
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"), *extra)
    j = (
        r.join(dr, _on("driver_id", by_drop))
        .join(co, _on("constructor_id", by_drop))
        .join(ra.join(ci, _on("circuit_id", by_drop)), _on("race_id", by_drop))
    )
    return j.select(
        "result_id",
        "race_id",
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        F.col("time").alias("race_time"),
        "fastest_lap",
        "points",
        "position",
        (F.col("file_date") if by_drop else file_date).alias("file_date"),
        (now if now is not None else F.current_timestamp()).alias("created_date"),
    )


def race_results_batch(joined: DataFrame) -> DataFrame:
    """One row per drop and non-null (driver_name, race_id), the lowest
    result_id winning; rows with a null name never match anything and all stay."""
    keys = ["file_date", "driver_name", "race_id"]
    ties = [(c, ASC_NULLS_FIRST) for c in joined.columns if c not in keys + ["result_id"]]
    # A number of its own keeps each row without a name, so that one pass does for both kinds.
    own = F.when(F.col("driver_name").isNull(), F.monotonically_increasing_id())
    picked = first_per_key(joined.withColumn("__own", own), [*keys, "__own"], [("result_id", ASC_NULLS_LAST)] + ties)
    return picked.select(*ddl_columns(RACE_RESULTS_SCHEMA))


def standings(race_results: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Season totals and rank per entity.

    ``total_points`` is the sum of points (null when all are null), ``wins``
    counts first places, and ``rank`` orders a season by points then wins,
    both descending with nulls last; ties share a rank and the next skips.
    The aggregate combines map-side before its shuffle, and the rank window
    sorts one season's aggregated rows, never raw results."""
    agg = race_results.groupBy("race_year", *entity).agg(
        F.sum("points").alias("total_points"),
        count_when(F.col("position") == 1).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()
    )
    return agg.withColumn("rank", F.rank().over(w))


def driver_standings_of(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"]).select(
        *ddl_columns(DRIVER_STANDINGS_SCHEMA)
    )


def constructor_standings_of(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["team"]).select(*ddl_columns(CONSTRUCTOR_STANDINGS_SCHEMA))


def calculated_batch(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, file_date: Column | None
) -> DataFrame:
    """Results joined to the driver, team and race snapshots of their drop
    (``file_date=None``: the inputs hold several drops, matched by drop)."""
    by_drop = file_date is None
    extra = ["file_date"] if by_drop else []
    r = results.select("race_id", "driver_id", "constructor_id", "position", "points", *extra)
    j = (
        r.join(drivers.select("driver_id", F.col("name").alias("driver_name"), *extra), _on("driver_id", by_drop))
        .join(constructors.select("constructor_id", F.col("name").alias("team_name"), *extra),
              _on("constructor_id", by_drop))
        .join(races.select("race_id", "race_year", *extra), _on("race_id", by_drop))
    )
    return j.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        (F.col("file_date") if by_drop else file_date).alias("file_date"),
    )


def qualifies(position: Column) -> Column:
    """A top-ten finish."""
    return position.between(1, 10)


def merge_calculated(target: DataFrame | None, batch: DataFrame, now: Column | None = None) -> DataFrame:
    """Column-level merge of a scored batch into calculated_race_results."""
    now = now if now is not None else F.current_timestamp()
    pos = F.col("src.position")
    return upsert_columns(
        target,
        batch,
        ["driver_id", "race_id"],
        update={
            "position": pos,
            "points": F.col("src.points"),
            "calculated_points": position_score(pos).cast("int"),
            "updated_date": now,
        },
        insert={
            "race_year": F.col("src.race_year"),
            "team_name": F.col("src.team_name"),
            "driver_id": F.col("src.driver_id"),
            "driver_name": F.col("src.driver_name"),
            "race_id": F.col("src.race_id"),
            "position": pos,
            "points": F.col("src.points"),
            "calculated_points": position_score(pos).cast("int"),
            "created_date": now,
            "updated_date": F.lit(None).cast("timestamp"),
        },
        delete_when=~F.coalesce(qualifies(pos), F.lit(False)),
    )


def calculated_from_deliveries(deliveries: DataFrame, now: Column) -> DataFrame:
    """What merging scored batches of several drops in date order leaves.  A
    finish is there when its latest delivery is in the top ten; it keeps the
    names of the first delivery since it last was not."""
    keys = ["driver_id", "race_id"]
    events = deliveries.withColumn("q", F.coalesce(qualifies(F.col("position")), F.lit(False)))
    per_key = events.groupBy(*keys).agg(
        F.max("file_date").alias("last_fd"),
        F.max(F.when(~F.col("q"), F.col("file_date"))).alias("broken_at"),
        F.max_by(F.struct("position", "points"), F.col("file_date")).alias("last"),
    ).filter(F.col("last_fd") > F.coalesce(F.col("broken_at"), F.lit("")))
    run = events.join(per_key.select(*keys, "broken_at"), keys).filter(
        F.col("file_date") > F.coalesce(F.col("broken_at"), F.lit(""))
    )
    first = run.groupBy(*keys).agg(
        F.min_by(F.struct("race_year", "team_name", "driver_name"), F.col("file_date")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_key.join(first, keys).select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        (F.lit(11) - F.col("last.position")).cast("int").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("deliveries") > 1, now).cast("timestamp").alias("updated_date"),
    )


# --------------------------------------------------------- incremental steps
def _snapshot(wh: Warehouse, dim: str, file_date: str) -> DataFrame:
    return wh.read_drop(wh.snapshot_path(dim), PROCESSED_SCHEMAS[dim], file_date)


def _fact_batch(wh: Warehouse, feed: str, file_date: str) -> DataFrame:
    return wh.read_drop(wh.batch_path(feed), PROCESSED_SCHEMAS[feed], file_date)


def staged_merge(
    wh: Warehouse, table: str, schema: str, file_date: str, part: str,
    merged_fn: Callable[[DataFrame | None], tuple[DataFrame, list]], job: str = "report",
) -> None:
    """Compute the next state of the touched partitions into staging (recorded),
    then swap it in with a dynamic partition overwrite.  A stop between the
    two repeats only the swap.  ``merged_fn`` takes the table, or None when there
    is none yet, and returns the next rows and the partitions they replace.

    A dynamic overwrite leaves alone a partition that receives no rows, so
    when a change empties a partition the whole next table is staged instead
    and swapped in with a plain overwrite, which Spark applies to the whole
    table.  Emptying is rare (every row of a season removed); nothing is
    deleted by hand."""
    staged_step = f"{job}:{table}:staged"
    whole_step = f"{staged_step}:whole"
    target = wh.table_path(table)
    staging = wh.staging_path(f"{table}-{job}", file_date)
    whole = staging + "_whole"
    if not wh.is_done(file_date, staged_step):
        current = wh.read(target, schema) if wh.exists(target) else None
        nxt, touched = merged_fn(current)
        write_path(nxt, staging)
        steps = [{"file_date": file_date, "step": staged_step, "table_name": table}]
        if current is not None:
            present = set(touched_partition_values(wh.read(staging, schema), part))
            replaced = rows_in_partitions(current, part, touched)
            if set(touched) - present - {None} and not replaced.filter(~F.col(part).isin(list(present - {None}))).isEmpty():
                rest = current.filter(~F.col(part).isin(touched))
                write_path(rest.unionByName(wh.read(staging, schema)), whole)
                steps.append({"file_date": file_date, "step": whole_step, "table_name": table})
            if job == "report":
                wh.note_changes(file_date, table, current, replaced, wh.read(staging, schema))
        elif job == "report":
            wh.note_changes(file_date, table, None, None, wh.read(staging, schema))
        wh.record_all(steps)
    if wh.is_done(file_date, whole_step):
        write_partitioned(wh.read(whole, schema), target, part)
    else:
        overwrite_partitions(wh.read(staging, schema), target, part)


def seasons_of(wh: Warehouse, file_date: str, through: str | None = None) -> dict[int, bool]:
    """Every season that may hold rows of a drop's races, and whether the drop
    itself puts them there.  A race can move to another season from one drop's
    calendar to the next, so what its earlier drops left lies in the old one."""
    races = wh.read(wh.snapshot_path("races"), PROCESSED_SCHEMAS["races"]).filter(F.col("file_date") <= F.lit(through or file_date))
    delivered = _fact_batch(wh, "results", file_date).select("race_id").distinct()
    seasons = races.join(delivered, "race_id", "left_semi").groupBy("race_year").agg(F.max(F.col("file_date") == F.lit(file_date)).alias("own"))
    return {r["race_year"]: r["own"] for r in seasons.collect()}


def refresh_race_results(wh: Warehouse, file_date: str) -> None:
    spark = wh.spark
    batch_path = wh.batch_path("race_results")
    if not wh.is_done(file_date, "report:race_results:batch"):
        joined = join_race_results(
            _fact_batch(wh, "results", file_date),
            _snapshot(wh, "races", file_date),
            _snapshot(wh, "circuits", file_date),
            _snapshot(wh, "drivers", file_date),
            _snapshot(wh, "constructors", file_date),
            F.lit(file_date),
        )
        batch = race_results_batch(joined)
        overwrite_partitions(batch, batch_path, "file_date")
        wh.record(file_date, "report:race_results:batch", "race_results")
    batch = wh.read_drop(batch_path, RACE_RESULTS_SCHEMA, file_date)

    def merged(current):
        seasons = list(seasons_of(wh, file_date))
        if current is None:
            return batch, seasons
        cur = rows_in_partitions(current, "race_year", seasons)
        keys = batch.filter(F.col("driver_name").isNotNull()).select("driver_name", "race_id")
        # Rows without a driver name match nothing; the drop's own go in case it is applied again.
        own = F.col("driver_name").isNull() & F.col("file_date").eqNullSafe(file_date)
        nxt = cur.filter(~own).join(keys, ["driver_name", "race_id"], "left_anti").unionByName(batch)
        return nxt, seasons

    staged_merge(wh, "race_results", RACE_RESULTS_SCHEMA, file_date, "race_year", merged)


def standings_table(wh: Warehouse, table: str, seasons: list) -> DataFrame:
    """Standings of some seasons, from race_results as stored."""
    rr = rows_in_partitions(wh.read(wh.table_path("race_results"), RACE_RESULTS_SCHEMA), "race_year", seasons)
    return driver_standings_of(rr) if table == "driver_standings" else constructor_standings_of(rr)


def refresh_standings(wh: Warehouse, file_date: str, table: str) -> None:
    """Recompute the seasons touched by a drop and replace only those partitions."""
    seasons = seasons_of(wh, file_date)
    st = standings_table(wh, table, list(seasons))
    if all(seasons.values()) and not wh.track_changes:
        overwrite_partitions(st, wh.table_path(table), "race_year")
    else:  # a season that races have left may have no standings any more
        staged_merge(wh, table, REPORT_SCHEMAS[table], file_date, "race_year", lambda _: (st, list(seasons)))


def refresh_calculated(wh: Warehouse, file_date: str) -> tuple[int, int]:
    """Returns (qualifying batch rows, table rows after the merge)."""
    batch_path = wh.batch_path("calculated_race_results")
    if not wh.is_done(file_date, "report:calculated_race_results:batch"):
        b = calculated_batch(
            _fact_batch(wh, "results", file_date),
            _snapshot(wh, "races", file_date),
            _snapshot(wh, "drivers", file_date),
            _snapshot(wh, "constructors", file_date),
            F.lit(file_date),
        )
        overwrite_partitions(b, batch_path, "file_date")
        wh.record(file_date, "report:calculated_race_results:batch", "calculated_race_results")
    batch = wh.read_drop(batch_path, CALCULATED_BATCH_SCHEMA, file_date)
    batch_rows = batch.filter(qualifies(F.col("position"))).count()

    def merged(current):
        seasons = list(seasons_of(wh, file_date))
        return merge_calculated(None if current is None else rows_in_partitions(current, "race_year", seasons), batch), seasons

    staged_merge(wh, "calculated_race_results", CALCULATED_SCHEMA, file_date, "race_year", merged)
    rows = wh.read(wh.table_path("calculated_race_results"), CALCULATED_SCHEMA).count()
    return batch_rows, rows


def read_report(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(wh.table_path(table), REPORT_SCHEMAS[table])
