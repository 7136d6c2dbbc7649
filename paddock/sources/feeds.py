"""The eight motor-racing feeds: declared schemas, keys and processed-table shapes.

A feed arrives as a series of dated deliveries ("drops").  Dimension feeds
(circuits, races, constructors, drivers) carry a full snapshot in every drop
and replace their processed table.  Fact feeds (results, pit_stops,
lap_times, qualifying) carry only new, late or corrected rows and are upserted
by key into a processed table laid out by race.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP_COLUMN = "file_date"

# Fact tables are laid out in folders by ranges of race ids: folder
# ``race_group=g`` holds races ``g * width`` to ``(g + 1) * width - 1``.  One
# folder per race would mean millions of tiny folders at scale; a range keeps
# files large while an upsert still rewrites only the folders of its races.
RACE_GROUP = "race_group"
DEFAULT_RACES_PER_FOLDER = 256


def race_group_of(race_id: Column, width: int) -> Column:
    """The layout folder of a race id."""
    return F.floor(race_id / F.lit(width)).cast("bigint")


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed is read and shaped into its processed table."""

    name: str
    schema: str  # declared raw schema, DDL, without the drop column
    kind: str  # "dimension" or "fact"
    raw_keys: tuple[str, ...]  # columns that must be non-null; the upsert key in raw names
    renames: tuple[tuple[str, str], ...]  # raw -> processed, in processed column order
    landing: str  # file or folder name inside a drop folder
    landing_format: str  # csv_header | csv_folder | json_lines | json_multiline | json_multiline_folder
    upsert_keys: tuple[str, ...] = ()  # processed names; facts only
    partition_by: str | None = None
    derived: tuple[str, ...] = field(default=())  # processed columns computed by the shaper
    # Whether two different rows for one key in a drop reject the drop.  Results
    # are instead reduced to one row per race and driver, and every survivor
    # is upserted.
    reject_conflicts: bool = True

    @property
    def processed_columns(self) -> list[str]:
        return [dst for _, dst in self.renames] + list(self.derived)

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"


CIRCUITS = FeedSpec(
    name="circuits",
    schema=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    kind="dimension",
    raw_keys=("circuitId",),
    renames=(
        ("circuitId", "circuit_id"),
        ("circuitRef", "circuit_ref"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("lat", "latitude"),
        ("lng", "longitude"),
        ("alt", "altitude"),
    ),
    landing="circuits.csv",
    landing_format="csv_header",
)

RACES = FeedSpec(
    name="races",
    schema=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
        "time STRING, url STRING"
    ),
    kind="dimension",
    raw_keys=("raceId",),
    renames=(
        ("raceId", "race_id"),
        ("year", "race_year"),
        ("round", "round"),
        ("circuitId", "circuit_id"),
        ("name", "name"),
    ),
    derived=("race_timestamp",),
    landing="races.csv",
    landing_format="csv_header",
    partition_by="race_year",
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    kind="dimension",
    raw_keys=("constructorId",),
    renames=(
        ("constructorId", "constructor_id"),
        ("constructorRef", "constructor_ref"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    landing="constructors.json",
    landing_format="json_lines",
)

DRIVERS = FeedSpec(
    name="drivers",
    schema=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, url STRING, nationality STRING, dob DATE"
    ),
    kind="dimension",
    raw_keys=("driverId",),
    renames=(
        ("driverId", "driver_id"),
        ("driverRef", "driver_ref"),
        ("number", "number"),
        ("code", "code"),
        ("name", "name"),
        ("nationality", "nationality"),
        ("dob", "dob"),
    ),
    landing="drivers.json",
    landing_format="json_lines",
)

RESULTS = FeedSpec(
    name="results",
    schema=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
        "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed STRING, statusId STRING"
    ),
    kind="fact",
    raw_keys=("resultId", "raceId", "driverId"),
    renames=(
        ("resultId", "result_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("positionText", "position_text"),
        ("positionOrder", "position_order"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"),
        ("rank", "rank"),
        ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ),
    upsert_keys=("result_id", "race_id"),
    reject_conflicts=False,
    landing="results.json",
    landing_format="json_lines",
    partition_by=RACE_GROUP,
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    schema=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds BIGINT"
    ),
    kind="fact",
    raw_keys=("raceId", "driverId", "stop"),
    renames=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    upsert_keys=("race_id", "driver_id", "stop"),
    landing="pit_stops.json",
    landing_format="json_multiline",
    partition_by=RACE_GROUP,
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT",
    kind="fact",
    raw_keys=("raceId", "driverId", "lap"),
    renames=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    upsert_keys=("race_id", "driver_id", "lap"),
    landing="lap_times",
    landing_format="csv_folder",
    partition_by=RACE_GROUP,
)

QUALIFYING = FeedSpec(
    name="qualifying",
    schema=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    kind="fact",
    raw_keys=("qualifyId", "raceId"),
    renames=(
        ("qualifyId", "qualify_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    upsert_keys=("qualify_id", "race_id"),
    landing="qualifying",
    landing_format="json_multiline_folder",
    partition_by=RACE_GROUP,
)

# Load order of one drop: the four snapshots, then the four incremental facts.
FEEDS: dict[str, FeedSpec] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = tuple(n for n, f in FEEDS.items() if not f.is_fact)
FACTS = tuple(n for n, f in FEEDS.items() if f.is_fact)

# Types that the raw catalog layer declares where they differ from the ingest schema.
RAW_LAYER_TYPES: dict[str, dict[str, str]] = {
    "results": {"points": "DOUBLE", "statusId": "INT", "fastestLapSpeed": "DOUBLE"},
    "pit_stops": {"stop": "INT"},
    "races": {"date": "DATE"},
}


def null_key_condition(spec: FeedSpec) -> Column:
    """True for rows that lack one of the feed's key columns."""
    cond = None
    for k in spec.raw_keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def ddl_columns(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


def raw_columns(spec: FeedSpec) -> list[str]:
    """Column names of the declared raw schema, in order."""
    return ddl_columns(spec.schema)


def with_drop_column(df: DataFrame, file_date: str) -> DataFrame:
    return df.withColumn(DROP_COLUMN, F.lit(file_date))


LINEAGE_DDL = "data_source STRING, file_date STRING, ingestion_date TIMESTAMP"

# Processed (cleaned) table schemas, in column order.
PROCESSED_SCHEMAS: dict[str, str] = {
    "circuits": (
        "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
        "latitude DOUBLE, longitude DOUBLE, altitude INT, " + LINEAGE_DDL
    ),
    "races": (
        "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
        "race_timestamp TIMESTAMP, " + LINEAGE_DDL
    ),
    "constructors": (
        "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, " + LINEAGE_DDL
    ),
    "drivers": (
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
        "nationality STRING, dob DATE, " + LINEAGE_DDL
    ),
    "results": (
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
        "grid INT, position INT, position_text STRING, position_order INT, points DOUBLE, laps INT, "
        "time STRING, milliseconds BIGINT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
        "fastest_lap_speed STRING, " + LINEAGE_DDL
    ),
    "pit_stops": (
        "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds BIGINT, " + LINEAGE_DDL
    ),
    "lap_times": (
        "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT, "
        + LINEAGE_DDL
    ),
    "qualifying": (
        "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING, " + LINEAGE_DDL
    ),
}
