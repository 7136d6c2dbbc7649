"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the raw feeds registered as views
under their feed names.  Where the jobs load drop by drop, the SQL computes
the same state in one pass: a fact table after the last drop holds, per key,
the row of the latest drop that delivered it; race_results holds, per
(driver_name, race_id), the latest drop's joined row; a scored finish exists
when its latest delivery is in the top ten, and keeps the names of the first
delivery of its current unbroken top-ten run.  Tests compare the jobs with
these queries.
"""

# -- shared building blocks ---------------------------------------------------
_CALENDAR = """
drops AS (
    SELECT file_date FROM circuits UNION SELECT file_date FROM races
    UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers
    UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
    UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying
),
last_drop AS (SELECT max(file_date) AS d FROM drops)"""

_DIMENSIONS = """
ra AS (SELECT DISTINCT raceId, year, round, circuitId, name, date, time, file_date FROM races WHERE raceId IS NOT NULL),
ci AS (SELECT DISTINCT circuitId, name, location, country, file_date FROM circuits WHERE circuitId IS NOT NULL),
co AS (SELECT DISTINCT constructorId, name, file_date FROM constructors WHERE constructorId IS NOT NULL),
dr AS (
    SELECT DISTINCT driverId, driverRef, number, code, name.forename || ' ' || name.surname AS name,
           nationality, dob, file_date
    FROM drivers WHERE driverId IS NOT NULL
)"""

_RESULT_BATCHES = """
res_clean AS (
    SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText,
           positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
           fastestLapSpeed, statusId, file_date
    FROM results
    WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL
),
res_batch AS (
    SELECT * FROM res_clean
    QUALIFY row_number() OVER (
        PARTITION BY file_date, raceId, driverId
        ORDER BY resultId ASC NULLS LAST, points ASC NULLS LAST, position ASC NULLS FIRST,
                 constructorId ASC NULLS FIRST, number ASC NULLS FIRST, grid ASC NULLS FIRST,
                 positionText ASC NULLS FIRST, positionOrder ASC NULLS FIRST, laps ASC NULLS FIRST,
                 time ASC NULLS FIRST, milliseconds ASC NULLS FIRST, fastestLap ASC NULLS FIRST,
                 rank ASC NULLS FIRST, fastestLapTime ASC NULLS FIRST, fastestLapSpeed ASC NULLS FIRST,
                 statusId ASC NULLS FIRST) = 1
),
res_final AS (
    SELECT * FROM res_batch
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
)"""

_RACE_RESULTS = """
rr_batch AS (
    SELECT b.resultId AS result_id, b.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
           try_strptime(ra.date || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
           ci.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, co.name AS team, b.grid, b.time AS race_time,
           b.fastestLap AS fastest_lap, b.points, b.position, b.file_date
    FROM res_batch b
    JOIN ra ON ra.raceId = b.raceId AND ra.file_date = b.file_date
    JOIN ci ON ci.circuitId = ra.circuitId AND ci.file_date = b.file_date
    JOIN dr d ON d.driverId = b.driverId AND d.file_date = b.file_date
    JOIN co ON co.constructorId = b.constructorId AND co.file_date = b.file_date
),
rr AS (
    SELECT * FROM (
        SELECT * FROM rr_batch WHERE driver_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY driver_name, race_id ORDER BY file_date DESC, result_id ASC) = 1
    )
    UNION ALL
    SELECT * FROM rr_batch WHERE driver_name IS NULL
)"""

_CALCULATED = """
cb AS (
    SELECT b.driverId AS driver_id, b.raceId AS race_id, ra.year AS race_year, d.name AS driver_name,
           co.name AS team_name, b.position, b.points, b.file_date,
           coalesce(b.position BETWEEN 1 AND 10, false) AS qualifies
    FROM res_batch b
    JOIN dr d ON d.driverId = b.driverId AND d.file_date = b.file_date
    JOIN co ON co.constructorId = b.constructorId AND co.file_date = b.file_date
    JOIN ra ON ra.raceId = b.raceId AND ra.file_date = b.file_date
),
ck AS (
    SELECT driver_id, race_id, max(CASE WHEN NOT qualifies THEN file_date END) AS broken_at
    FROM cb GROUP BY driver_id, race_id
),
run AS (
    SELECT cb.* FROM cb JOIN ck USING (driver_id, race_id)
    WHERE cb.file_date > coalesce(ck.broken_at, '')
),
calc AS (
    SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
           CAST(11 - l.position AS INTEGER) AS calculated_points
    FROM (SELECT * FROM run QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1) f
    JOIN (SELECT * FROM run QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1) l
      USING (driver_id, race_id)
)"""

_STANDINGS = """
driver_st AS (
    SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           CAST(rank() OVER (PARTITION BY race_year
                             ORDER BY sum(points) DESC NULLS LAST,
                                      count(*) FILTER (WHERE position = 1) DESC NULLS LAST) AS INTEGER) AS rank
    FROM rr GROUP BY race_year, driver_name, driver_nationality
)"""

_DRIVERS_NOW = """
drivers_now AS (
    SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name, nationality, dob
    FROM dr WHERE file_date = (SELECT d FROM last_drop)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_RR_PREFIX = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _RACE_RESULTS)
_ST_PREFIX = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _RACE_RESULTS, _STANDINGS)
_CALC_PREFIX = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _CALCULATED)
_DRIVERS_PREFIX = _with(_CALENDAR, _DIMENSIONS, _DRIVERS_NOW)

# -- standings ----------------------------------------------------------------
DRIVER_STANDINGS_SQL = _ST_PREFIX + "SELECT * FROM driver_st"

CONSTRUCTOR_STANDINGS_SQL = _RR_PREFIX + """
SELECT race_year, team, sum(points) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC NULLS LAST) AS INTEGER) AS rank
FROM rr GROUP BY race_year, team"""

TOUCHED_SEASONS_SQL = _RR_PREFIX + "SELECT DISTINCT file_date, race_year FROM rr_batch"

# -- dominance ----------------------------------------------------------------
_TOTALS = """count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points"""

DRIVER_CAREER_POINTS_SQL = _CALC_PREFIX + """
SELECT driver_name, CAST(sum(calculated_points) AS BIGINT) AS total_points FROM calc GROUP BY driver_name"""

DOMINANT_DRIVERS_2001_2010_SQL = _CALC_PREFIX + f"""
SELECT driver_name, {_TOTALS} FROM calc WHERE race_year BETWEEN 2001 AND 2010
GROUP BY driver_name HAVING count(*) >= 50"""

DOMINANT_TEAMS_SQL = _CALC_PREFIX + f"""
SELECT team_name, {_TOTALS} FROM calc GROUP BY team_name HAVING count(*) >= 100"""

DOMINANT_TEAMS_BY_PERIOD_SQL = _CALC_PREFIX + f"""
SELECT '2011-2020' AS period, team_name, {_TOTALS} FROM calc WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name HAVING count(*) >= 100
UNION ALL
SELECT '2001-2010' AS period, team_name, {_TOTALS} FROM calc WHERE race_year BETWEEN 2001 AND 2010
GROUP BY team_name HAVING count(*) >= 100"""

_DRIVER_RANK = f"""
driver_rank AS (
    SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
    FROM (SELECT driver_name, {_TOTALS} FROM calc GROUP BY driver_name HAVING count(*) >= 50)
)"""

_TEAM_RANK = f"""
team_rank AS (
    SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
    FROM (SELECT team_name, {_TOTALS} FROM calc GROUP BY team_name HAVING count(*) >= 100)
)"""

DRIVER_DOMINANCE_RANK_SQL = (
    _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _CALCULATED, _DRIVER_RANK) + "SELECT * FROM driver_rank"
)
TEAM_DOMINANCE_RANK_SQL = (
    _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _CALCULATED, _TEAM_RANK) + "SELECT * FROM team_rank"
)

TOP_DRIVERS_BY_YEAR_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _CALCULATED, _DRIVER_RANK) + f"""
SELECT race_year, driver_name, {_TOTALS} FROM calc
WHERE driver_name IN (SELECT driver_name FROM driver_rank WHERE driver_rank <= 10)
GROUP BY race_year, driver_name"""


def _top_teams_sql(k: int) -> str:
    return _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _CALCULATED, _TEAM_RANK) + f"""
SELECT race_year, team_name, {_TOTALS} FROM calc
WHERE team_name IN (SELECT team_name FROM team_rank WHERE team_rank <= {k})
GROUP BY race_year, team_name"""


TOP_TEAMS_BY_YEAR_SQL = _top_teams_sql(5)
TOP10_TEAMS_BY_YEAR_SQL = _top_teams_sql(10)

# -- race_results slices -------------------------------------------------------
SEASON_RACE_COUNT_SQL = _RR_PREFIX + """
SELECT count(DISTINCT race_id) AS race_count FROM rr WHERE race_year = 2020"""

DRIVER_SEASON_TOTALS_SQL = _RR_PREFIX + """
SELECT sum(points) AS total_points, count(DISTINCT race_id) AS number_of_races
FROM rr WHERE race_year = 2020 AND driver_name = 'Tavio Quenmar'"""

SEASON_DRIVER_TOTALS_SQL = _RR_PREFIX + """
SELECT driver_name, sum(points) AS total_points, count(DISTINCT race_id) AS number_of_races
FROM rr WHERE race_year = 2020 GROUP BY driver_name"""

SEASON_POINTS_RANK_SQL = _RR_PREFIX + """
SELECT driver_name, race_year, sum(points) AS total_points, count(DISTINCT race_id) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM rr WHERE race_year IN (2019, 2020) GROUP BY driver_name, race_year"""

STANDINGS_2018_VS_2020_SQL = _ST_PREFIX + """
SELECT a.driver_name, a.driver_nationality AS driver_nationality_2018, a.total_points AS total_points_2018,
       a.rank AS rank_2018, b.driver_nationality AS driver_nationality_2020,
       b.total_points AS total_points_2020, b.rank AS rank_2020
FROM (SELECT * FROM driver_st WHERE race_year = 2018) a
JOIN (SELECT * FROM driver_st WHERE race_year = 2020) b ON a.driver_name = b.driver_name"""

STANDINGS_2018_OR_2020_SQL = _ST_PREFIX + """
SELECT a.driver_name AS driver_name_2018, a.driver_nationality AS driver_nationality_2018,
       a.total_points AS total_points_2018, a.rank AS rank_2018,
       b.driver_name AS driver_name_2020, b.driver_nationality AS driver_nationality_2020,
       b.total_points AS total_points_2020, b.rank AS rank_2020
FROM (SELECT * FROM driver_st WHERE race_year = 2018) a
FULL OUTER JOIN (SELECT * FROM driver_st WHERE race_year = 2020) b ON a.driver_name = b.driver_name"""

STANDINGS_2018_NOT_2020_SQL = _ST_PREFIX + """
SELECT race_year, driver_name, total_points, driver_nationality, rank
FROM driver_st a WHERE race_year = 2018
  AND NOT EXISTS (SELECT 1 FROM driver_st b WHERE b.race_year = 2020 AND b.driver_name = a.driver_name)"""

# -- processed fact tables -----------------------------------------------------
_FACTS = """
pit_final AS (
    SELECT * FROM (SELECT DISTINCT * FROM pit_stops
                   WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
),
lap_final AS (
    SELECT * FROM (SELECT DISTINCT * FROM lap_times
                   WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
qual_final AS (
    SELECT * FROM (SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)"""

RACE_ROW_COUNTS_SQL = _with(_CALENDAR, _RESULT_BATCHES, _FACTS) + """
SELECT 'results' AS table_name, raceId AS race_id, count(*) AS row_count FROM res_final GROUP BY raceId
UNION ALL SELECT 'pit_stops', raceId, count(*) FROM pit_final GROUP BY raceId
UNION ALL SELECT 'lap_times', raceId, count(*) FROM lap_final GROUP BY raceId
UNION ALL SELECT 'qualifying', raceId, count(*) FROM qual_final GROUP BY raceId"""

DUPLICATE_RESULT_KEYS_SQL = _with(_CALENDAR, _RESULT_BATCHES) + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS row_count
FROM res_final GROUP BY raceId, driverId HAVING count(*) > 1"""

INGEST_DROP_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _FACTS) + """
SELECT 'circuits' AS table_name, (SELECT count(DISTINCT circuitId) FROM ci WHERE file_date = (SELECT d FROM last_drop)) AS row_count,
       (SELECT count(*) FROM circuits WHERE circuitId IS NULL AND file_date = (SELECT d FROM last_drop)) AS quarantined
UNION ALL SELECT 'races', (SELECT count(DISTINCT raceId) FROM ra WHERE file_date = (SELECT d FROM last_drop)),
       (SELECT count(*) FROM races WHERE raceId IS NULL AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'constructors', (SELECT count(DISTINCT constructorId) FROM co WHERE file_date = (SELECT d FROM last_drop)),
       (SELECT count(*) FROM constructors WHERE constructorId IS NULL AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'drivers', (SELECT count(DISTINCT driverId) FROM dr WHERE file_date = (SELECT d FROM last_drop)),
       (SELECT count(*) FROM drivers WHERE driverId IS NULL AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'results', (SELECT count(*) FROM res_final),
       (SELECT count(*) FROM results WHERE (resultId IS NULL OR raceId IS NULL OR driverId IS NULL)
                                        AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'pit_stops', (SELECT count(*) FROM pit_final),
       (SELECT count(*) FROM pit_stops WHERE (raceId IS NULL OR driverId IS NULL OR stop IS NULL)
                                          AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'lap_times', (SELECT count(*) FROM lap_final),
       (SELECT count(*) FROM lap_times WHERE (raceId IS NULL OR driverId IS NULL OR lap IS NULL)
                                          AND file_date = (SELECT d FROM last_drop))
UNION ALL SELECT 'qualifying', (SELECT count(*) FROM qual_final),
       (SELECT count(*) FROM qualifying WHERE (qualifyId IS NULL OR raceId IS NULL)
                                           AND file_date = (SELECT d FROM last_drop))"""

# -- drivers -------------------------------------------------------------------
DRIVER_COUNT_SQL = _DRIVERS_PREFIX + "SELECT count(*) AS driver_count FROM drivers_now"

NATIONALITY_DRIVER_COUNTS_SQL = _DRIVERS_PREFIX + """
SELECT nationality, count(*) AS drivers_count FROM drivers_now GROUP BY nationality HAVING count(*) > 50"""

YOUNGEST_BY_NATIONALITY_SQL = _DRIVERS_PREFIX + """
SELECT driver_id, name, nationality, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM drivers_now"""

DRIVER_NAME_PARTS_SQL = _DRIVERS_PREFIX + """
SELECT driver_id, name, string_split(name, ' ')[1] AS first_name,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS last_name
FROM drivers_now"""

DRIVER_CODE_LABEL_SQL = _DRIVERS_PREFIX + """
SELECT driver_id, driver_ref || '-' || code AS driver_code FROM drivers_now"""

FORMATTED_BIRTH_DATES_SQL = _DRIVERS_PREFIX + """
SELECT driver_id, dob, strftime(dob, '%d-%m-%Y') AS formatted_dob FROM drivers_now"""

YOUNG_DRIVERS_OF_NATIONALITY_SQL = _DRIVERS_PREFIX + """
SELECT * FROM drivers_now
WHERE nationality = (SELECT nationality FROM drivers_now WHERE driver_id = 1)
  AND dob >= DATE '1990-01-01'"""

# -- circuits and races of the last drop ----------------------------------------
_CIRCUIT_RACE = _with(_CALENDAR, _DIMENSIONS) + """,
c AS (SELECT circuitId AS circuit_id, name AS circuit_name, location, country FROM ci
      WHERE file_date = (SELECT d FROM last_drop) AND circuitId < 70),
r AS (SELECT circuitId AS race_circuit_id, raceId AS race_id, name AS race_name, round FROM ra
      WHERE file_date = (SELECT d FROM last_drop) AND year = 2019)
"""

_PAIR = "c.circuit_id, c.circuit_name, c.location, c.country, r.race_id, r.race_name, r.round"

CIRCUITS_RACES_INNER_SQL = _CIRCUIT_RACE + f"SELECT {_PAIR} FROM c JOIN r ON c.circuit_id = r.race_circuit_id"
CIRCUITS_RACES_LEFT_SQL = _CIRCUIT_RACE + f"SELECT {_PAIR} FROM c LEFT JOIN r ON c.circuit_id = r.race_circuit_id"
CIRCUITS_RACES_RIGHT_SQL = _CIRCUIT_RACE + f"SELECT {_PAIR} FROM c RIGHT JOIN r ON c.circuit_id = r.race_circuit_id"
CIRCUITS_RACES_FULL_SQL = _CIRCUIT_RACE + """
SELECT c.circuit_id, c.circuit_name, c.location, c.country, r.race_circuit_id, r.race_id, r.race_name, r.round
FROM c FULL OUTER JOIN r ON c.circuit_id = r.race_circuit_id"""
CIRCUITS_WITH_RACES_SQL = _CIRCUIT_RACE + """
SELECT * FROM c WHERE EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = c.circuit_id)"""
CIRCUITS_WITHOUT_RACES_SQL = _CIRCUIT_RACE + """
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = c.circuit_id)"""
CIRCUITS_RACES_CROSS_SQL = _CIRCUIT_RACE + f"SELECT {_PAIR} FROM c CROSS JOIN r"

# -- raw layer -------------------------------------------------------------------
RAW_FEED_TABLES_SQL = """
SELECT 'circuits' AS table_name, file_date, count(*) AS line_count, CAST(0 AS BIGINT) AS bad_typed
FROM circuits GROUP BY file_date
UNION ALL SELECT 'races', file_date, count(*),
       count(*) FILTER (WHERE date IS NOT NULL AND TRY_CAST(date AS DATE) IS NULL) FROM races GROUP BY file_date
UNION ALL SELECT 'constructors', file_date, count(*), 0 FROM constructors GROUP BY file_date
UNION ALL SELECT 'drivers', file_date, count(*), 0 FROM drivers GROUP BY file_date
UNION ALL SELECT 'results', file_date, count(*),
       count(*) FILTER (WHERE (statusId IS NOT NULL AND TRY_CAST(statusId AS INTEGER) IS NULL)
                           OR (fastestLapSpeed IS NOT NULL AND TRY_CAST(fastestLapSpeed AS DOUBLE) IS NULL))
FROM results GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*),
       count(*) FILTER (WHERE stop IS NOT NULL AND TRY_CAST(stop AS INTEGER) IS NULL) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*), 0 FROM lap_times GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*), 0 FROM qualifying GROUP BY file_date"""

# -- lap and stop timing -----------------------------------------------------------
# A lap's time in milliseconds, from its m:ss.fff text where only that was delivered.
_TIMED_LAPS = """, timed AS (
  SELECT * REPLACE (coalesce(milliseconds, CAST(round((TRY_CAST(string_split(time, ':')[1] AS DOUBLE) * 60
                    + TRY_CAST(string_split(time, ':')[2] AS DOUBLE)) * 1000) AS BIGINT)) AS milliseconds) FROM lap_final)"""

FASTEST_LAPS_SQL = _with(_CALENDAR, _FACTS) + _TIMED_LAPS + """
SELECT raceId AS race_id, driverId AS driver_id, lap, time, milliseconds FROM timed
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)"""

DRIVER_SEASON_LAPS_SQL = _with(_CALENDAR, _DIMENSIONS, _FACTS) + _TIMED_LAPS + """
SELECT l.driverId AS driver_id, r.year AS race_year, count(l.milliseconds) AS laps,
       min(l.milliseconds) AS best_milliseconds, avg(l.milliseconds) AS mean_milliseconds
FROM timed l JOIN ra r ON r.raceId = l.raceId AND r.file_date = (SELECT d FROM last_drop)
GROUP BY l.driverId, r.year"""

QUALIFYING_TO_FINISH_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _FACTS) + """
SELECT r.year AS race_year, q.driverId AS driver_id, count(*) AS races, avg(q.position - f.position) AS mean_gain
FROM (SELECT * FROM qual_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1) q
JOIN (SELECT * FROM res_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1) f
  ON f.raceId = q.raceId AND f.driverId = q.driverId
JOIN ra r ON r.raceId = q.raceId AND r.file_date = (SELECT d FROM last_drop)
WHERE q.position IS NOT NULL AND f.position IS NOT NULL
GROUP BY r.year, q.driverId"""

LAP_TIME_SPREAD_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _FACTS) + _TIMED_LAPS + """,
team_of AS (
  SELECT f.raceId, f.driverId, c.name
  FROM (SELECT * FROM res_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1) f
  JOIN co c ON c.constructorId = f.constructorId AND c.file_date = (SELECT d FROM last_drop))
SELECT l.raceId AS race_id, l.driverId AS driver_id, any_value(t.name) AS team, count(*) AS laps,
       quantile_cont(l.milliseconds, 0.5) AS median_ms,
       quantile_cont(l.milliseconds, 0.75) - quantile_cont(l.milliseconds, 0.25) AS spread_ms
FROM timed l LEFT JOIN team_of t ON t.raceId = l.raceId AND t.driverId = l.driverId
WHERE l.milliseconds < 600000 AND NOT EXISTS (
  SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap)
GROUP BY l.raceId, l.driverId"""

PIT_STOP_SUMMARY_SQL = _with(_CALENDAR, _FACTS) + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       sum(CASE WHEN len(string_split(duration, ':')) = 2
                THEN TRY_CAST(string_split(duration, ':')[1] AS DOUBLE) * 60
                     + TRY_CAST(string_split(duration, ':')[2] AS DOUBLE)
                WHEN len(string_split(duration, ':')) = 1 THEN TRY_CAST(duration AS DOUBLE) END) AS total_seconds
FROM pit_final GROUP BY raceId, driverId"""


# -- form over seasons, teams and stints ---------------------------------------------
CHAMPIONSHIP_PROGRESS_SQL = _RR_PREFIX + """,
calendar AS (SELECT raceId, round FROM ra WHERE file_date = (SELECT d FROM last_drop)),
ordered AS (
  SELECT rr.race_year, c.round, rr.race_id, driver_name, driver_nationality, coalesce(points, 0) AS points,
         dense_rank() OVER (PARTITION BY rr.race_year ORDER BY c.round NULLS LAST, rr.race_id) AS n
  FROM rr LEFT JOIN calendar c ON c.raceId = rr.race_id),
entered AS (SELECT DISTINCT race_year, round, race_id, driver_name, driver_nationality, n FROM ordered),
so_far AS (
  SELECT e.race_year, e.round, e.race_id, e.driver_name, e.driver_nationality, e.n, sum(o.points) AS points_so_far
  FROM entered e JOIN ordered o ON o.race_year = e.race_year AND o.n <= e.n
   AND o.driver_name IS NOT DISTINCT FROM e.driver_name AND o.driver_nationality IS NOT DISTINCT FROM e.driver_nationality
  GROUP BY ALL)
SELECT s.race_year, s.round, s.race_id, s.driver_name, s.driver_nationality, s.points_so_far,
       max(l.best) AS lead_points, max(l.best - s.points_so_far) AS gap
FROM so_far s JOIN (SELECT race_year, n, max(points_so_far) AS best FROM so_far GROUP BY ALL) l ON l.race_year = s.race_year AND l.n <= s.n
GROUP BY ALL"""

TEAMMATE_DUELS_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES) + """,
entry AS (SELECT * FROM res_final QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1)
SELECT r.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_id, b.driverId AS rival_id, count(*) AS duels,
       count(*) FILTER (WHERE coalesce(a.position, 9999) < coalesce(b.position, 9999)) AS driver_ahead,
       count(*) FILTER (WHERE coalesce(b.position, 9999) < coalesce(a.position, 9999)) AS rival_ahead
FROM entry a JOIN entry b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN ra r ON r.raceId = a.raceId AND r.file_date = (SELECT d FROM last_drop)
WHERE a.position IS NOT NULL OR b.position IS NOT NULL
GROUP BY ALL"""

STINT_PACE_SQL = _with(_CALENDAR, _FACTS) + _TIMED_LAPS + """,
stopped AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
numbered AS (
  SELECT t.*, 1 + (SELECT count(*) FROM stopped s WHERE s.raceId = t.raceId AND s.driverId = t.driverId AND s.lap < t.lap) AS stint
  FROM timed t WHERE NOT EXISTS (SELECT 1 FROM stopped s WHERE s.raceId = t.raceId AND s.driverId = t.driverId AND s.lap = t.lap))
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, avg(milliseconds) AS mean_ms, CASE WHEN count(*) > 1 THEN regr_slope(milliseconds, lap) END AS wear_ms_per_lap
FROM numbered WHERE milliseconds < 600000 GROUP BY ALL"""

OVERTAKES_BY_CIRCUIT_SQL = _with(_CALENDAR, _DIMENSIONS, _FACTS) + """,
clear AS (
  SELECT raceId, driverId, lap, position FROM lap_final l WHERE position IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap)),
running AS (SELECT a.raceId, a.driverId, b.lap, a.position AS was, b.position FROM clear a JOIN clear b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap + 1)
SELECT r.circuitId AS circuit_id, any_value(c.name) AS circuit_name, count(DISTINCT x.raceId) AS races, count(*) AS comparisons,
       count(*) FILTER (WHERE (x.was < y.was AND x.position > y.position) OR (x.was > y.was AND x.position < y.position)) AS overtakes,
       overtakes / comparisons AS pass_rate
FROM running x JOIN running y ON x.raceId = y.raceId AND x.lap = y.lap AND x.driverId < y.driverId
JOIN ra r ON r.raceId = x.raceId AND r.file_date = (SELECT d FROM last_drop) AND r.circuitId IS NOT NULL
LEFT JOIN ci c ON c.circuitId = r.circuitId AND c.file_date = r.file_date
GROUP BY r.circuitId"""

UNKNOWN_IDS_SQL = _with(_CALENDAR, _DIMENSIONS, _RESULT_BATCHES, _FACTS) + """,
now AS (SELECT d FROM last_drop),
held AS (
  SELECT 'results' AS table_name, 'race_id' AS column_name, raceId AS missing_id FROM res_final
  UNION ALL SELECT 'results', 'driver_id', driverId FROM res_final
  UNION ALL SELECT 'results', 'constructor_id', constructorId FROM res_final
  UNION ALL SELECT 'qualifying', 'race_id', raceId FROM qual_final
  UNION ALL SELECT 'qualifying', 'driver_id', driverId FROM qual_final
  UNION ALL SELECT 'qualifying', 'constructor_id', constructorId FROM qual_final
  UNION ALL SELECT 'pit_stops', 'race_id', raceId FROM pit_final
  UNION ALL SELECT 'pit_stops', 'driver_id', driverId FROM pit_final
  UNION ALL SELECT 'lap_times', 'race_id', raceId FROM lap_final
  UNION ALL SELECT 'lap_times', 'driver_id', driverId FROM lap_final
  UNION ALL SELECT 'races', 'circuit_id', circuitId FROM ra WHERE file_date = (FROM now))
SELECT table_name, column_name, missing_id, count(*) AS row_count FROM held
WHERE NOT coalesce(CASE column_name
    WHEN 'race_id' THEN missing_id IN (SELECT raceId FROM ra WHERE file_date = (FROM now))
    WHEN 'driver_id' THEN missing_id IN (SELECT driverId FROM dr WHERE file_date = (FROM now))
    WHEN 'constructor_id' THEN missing_id IN (SELECT constructorId FROM co WHERE file_date = (FROM now))
    ELSE missing_id IN (SELECT circuitId FROM ci WHERE file_date = (FROM now)) END, false)
GROUP BY ALL"""


# -- corrections in dimension snapshots -------------------------------------------------
def _snapshot_changes(feed: str, key: str, columns: dict[str, str]) -> str:
    """Differences between neighbouring snapshots; ``columns`` are SQL conditions by name."""
    corrected = "\n".join(
        f"UNION ALL SELECT '{feed}', a.file_date, a.{key}, '{name}' FROM a JOIN b ON a.{key} = b.{key} AND a.earlier = b.file_date WHERE {differs}"
        for name, differs in columns.items()
    )
    return f"""
SELECT * FROM (
WITH dates AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS earlier FROM (SELECT DISTINCT file_date FROM {feed})),
b AS (SELECT DISTINCT * FROM {feed}), a AS (SELECT b.*, earlier FROM b JOIN dates USING (file_date) WHERE earlier IS NOT NULL)
SELECT '{feed}' AS table_name, a.file_date, a.{key} AS entity_id, 'added' AS change
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.{key} = a.{key} AND b.file_date = a.earlier)
UNION ALL SELECT '{feed}', d.file_date, b.{key}, 'removed' FROM b JOIN dates d ON d.earlier = b.file_date
WHERE NOT EXISTS (SELECT 1 FROM b c WHERE c.{key} = b.{key} AND c.file_date = d.file_date)
{corrected})"""


def _differ(*columns: str) -> dict[str, str]:
    return {c: f"a.{c} IS DISTINCT FROM b.{c}" for c in columns}


DIMENSION_CHANGES_SQL = "\nUNION ALL".join((
    _snapshot_changes("circuits", "circuitId", _differ("circuitRef", "name", "location", "country", "lat", "lng", "alt", "url")),
    _snapshot_changes("races", "raceId", _differ("year", "round", "circuitId", "name", "date", "time", "url")),
    _snapshot_changes("constructors", "constructorId", _differ("constructorRef", "name", "nationality", "url")),
    _snapshot_changes("drivers", "driverId", _differ("driverRef", "number", "code", "url", "nationality", "dob") | {
        "name": "a.name.forename IS DISTINCT FROM b.name.forename OR a.name.surname IS DISTINCT FROM b.name.surname"}),
))


# -- tables whose rows carry a load or write time ----------------------------------
# These state every column except the load/write time stamps (ingestion_date,
# created_date, updated_date), which no query can know in advance; tests
# compare the jobs on the other columns.
RACE_RESULTS_ROWS_SQL = _RR_PREFIX + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, race_time, fastest_lap, points, position, file_date
FROM rr"""

CALCULATED_RACE_RESULTS_ROWS_SQL = _CALC_PREFIX + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points FROM calc"""

_LAST = "file_date = (SELECT d FROM last_drop)"

INGEST_CIRCUITS_ROWS_SQL = _with(_CALENDAR, _DIMENSIONS) + f"""
SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, 'feed' AS data_source, file_date
FROM circuits WHERE circuitId IS NOT NULL AND {_LAST}"""

INGEST_RACES_ROWS_SQL = _with(_CALENDAR) + f"""
SELECT DISTINCT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp, 'feed' AS data_source, file_date
FROM races WHERE raceId IS NOT NULL AND {_LAST}"""

INGEST_CONSTRUCTORS_ROWS_SQL = _with(_CALENDAR) + f"""
SELECT DISTINCT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'feed' AS data_source, file_date
FROM constructors WHERE constructorId IS NOT NULL AND {_LAST}"""

INGEST_DRIVERS_ROWS_SQL = _with(_CALENDAR, _DIMENSIONS) + f"""
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name, nationality, dob,
       'feed' AS data_source, file_date
FROM dr WHERE {_LAST}"""

INGEST_RESULTS_ROWS_SQL = _with(_CALENDAR, _RESULT_BATCHES) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, 'feed' AS data_source, file_date
FROM res_final"""

INGEST_PIT_STOPS_ROWS_SQL = _with(_CALENDAR, _FACTS) + """
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
       'feed' AS data_source, file_date
FROM pit_final"""

INGEST_LAP_TIMES_ROWS_SQL = _with(_CALENDAR, _FACTS) + """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, 'feed' AS data_source, file_date
FROM lap_final"""

INGEST_QUALIFYING_ROWS_SQL = _with(_CALENDAR, _FACTS) + """
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, position, q1, q2, q3, 'feed' AS data_source, file_date
FROM qual_final"""


LAP_TIMES_BY_WHOLE_RACE_ROWS_SQL = """
SELECT DISTINCT driverId AS driver_id, lap, position, time, milliseconds, 'feed' AS data_source, file_date, raceId AS race_id
FROM lap_times l WHERE file_date = (SELECT max(file_date) FROM lap_times m WHERE m.raceId = l.raceId)"""
