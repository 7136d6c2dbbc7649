"""Dominance analyses over the scored top-ten finishes.

Every report groups ``calculated_race_results`` by a driver or team name
(exact text; a null name is one group), counting rows as ``total_races``
(top-ten finishes, each car of a team counting), summing
``calculated_points`` and averaging over the rows.  Thresholds filter groups
before any rank is given, so small groups use up no rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum top-ten finishes for a driver / a team to count as dominant.
DRIVER_MIN_FINISHES = 50
TEAM_MIN_FINISHES = 100


def finish_totals(calculated: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, points sum and mean per group; map-side combined."""
    agg = calculated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    return agg.withColumn("avg_points", F.col("total_points") / F.col("total_races"))


def in_seasons(calculated: DataFrame, first: int, last: int) -> DataFrame:
    return calculated.filter(F.col("race_year").between(first, last))


def driver_career_points(calculated: DataFrame) -> DataFrame:
    """Total calculated points per driver name, highest first, no threshold."""
    return (
        calculated.groupBy("driver_name")
        .agg(F.sum("calculated_points").cast("bigint").alias("total_points"))
        .orderBy(F.col("total_points").desc())
    )


def dominant(calculated: DataFrame, key: str, min_finishes: int) -> DataFrame:
    """Groups with at least ``min_finishes`` rows, best mean first."""
    return (
        finish_totals(calculated, [key])
        .filter(F.col("total_races") >= min_finishes)
        .orderBy(F.col("avg_points").desc())
    )


def dominant_drivers(calculated: DataFrame, first: int = 2001, last: int = 2010) -> DataFrame:
    return dominant(in_seasons(calculated, first, last), "driver_name", DRIVER_MIN_FINISHES)


def dominant_teams(calculated: DataFrame) -> DataFrame:
    return dominant(calculated, "team_name", TEAM_MIN_FINISHES)


def dominant_teams_by_period(calculated: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """The dominant-teams report for each period, labelled ``first-last``.

    The period label is attached to each row and made part of the grouping,
    so all periods come out of one aggregation."""
    labelled = None
    for first, last in periods:
        part = in_seasons(calculated, first, last).withColumn("period", F.lit(f"{first}-{last}"))
        labelled = part if labelled is None else labelled.unionByName(part)
    return (
        finish_totals(labelled, ["period", "team_name"])
        .filter(F.col("total_races") >= TEAM_MIN_FINISHES)
        .select("period", "team_name", "total_races", "total_points", "avg_points")
        .orderBy("period", F.col("avg_points").desc())
    )


def dominance_rank(calculated: DataFrame, key: str, min_finishes: int, rank_name: str) -> DataFrame:
    """Kept groups ranked by mean, best first; ties share a rank and the next skips.

    A group's rank is one plus the number of groups with a better mean.  That is
    counted over the distinct means, of which there are far fewer than groups,
    and joined back, so the groups themselves never meet in one task."""
    kept = finish_totals(calculated, [key]).filter(F.col("total_races") >= min_finishes)
    better = Window.orderBy(F.col("avg_points").desc()).rowsBetween(Window.unboundedPreceding, -1)
    means = kept.groupBy("avg_points").agg(F.count(F.lit(1)).alias("groups"))
    ranks = means.select("avg_points", (F.coalesce(F.sum("groups").over(better), F.lit(0)) + 1).cast("int").alias(rank_name))
    return kept.join(ranks, "avg_points").select(*kept.columns, rank_name)


def driver_dominance_rank(calculated: DataFrame) -> DataFrame:
    return dominance_rank(calculated, "driver_name", DRIVER_MIN_FINISHES, "driver_rank")


def team_dominance_rank(calculated: DataFrame) -> DataFrame:
    return dominance_rank(calculated, "team_name", TEAM_MIN_FINISHES, "team_rank")


def yearly_trend(calculated: DataFrame, ranked: DataFrame, key: str, rank_name: str, k: int) -> DataFrame:
    """Per season totals for the groups ranked ``k`` or better (ties may add
    groups).  The names semi-join the finishes, so the finishes are never
    broadcast or collected."""
    top = ranked.filter(F.col(rank_name) <= k).select(F.col(key).alias("__top"))
    # Null-safe: a null name is a group of its own and can rank too.
    rows = calculated.join(top, calculated[key].eqNullSafe(top["__top"]), "left_semi")
    return (
        finish_totals(rows, ["race_year", key])
        .select("race_year", key, "total_races", "total_points", "avg_points")
        .orderBy("race_year", F.col("avg_points").desc())
    )


def top_drivers_by_year(calculated: DataFrame, k: int = 10) -> DataFrame:
    return yearly_trend(calculated, driver_dominance_rank(calculated), "driver_name", "driver_rank", k)


def top_teams_by_year(calculated: DataFrame, k: int = 5) -> DataFrame:
    return yearly_trend(calculated, team_dominance_rank(calculated), "team_name", "team_rank", k)
