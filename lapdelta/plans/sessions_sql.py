"""DuckDB SQL stating what the session analytics return, used to test them."""

from lapdelta.plans.laps_sql import CURRENT_LAPS_CTE, LEGAL, POLE_DRIVER_CTE, STAGED_SESSION, TIMED, nn

SK = "series, season, round, session"

SESSION_LEADERBOARD_SQL = f"""
WITH {CURRENT_LAPS_CTE},
best AS (
    SELECT {SK}, Driver, min(LapTime_seconds) AS best_lap_seconds, count(*) AS legal_laps
    FROM cur WHERE {LEGAL} GROUP BY {SK}, Driver
)
SELECT {STAGED_SESSION}, Driver AS driver_code,
    CAST(1 + (SELECT count(*) FROM best b2 WHERE b2.series = b.series AND b2.season = b.season
        AND b2.round = b.round AND b2.session = b.session AND b2.best_lap_seconds < b.best_lap_seconds) AS INTEGER)
        AS position,
    best_lap_seconds, legal_laps,
    best_lap_seconds - min(best_lap_seconds) OVER (PARTITION BY {SK}) AS gap_to_leader_seconds,
    best_lap_seconds - (SELECT max(b3.best_lap_seconds) FROM best b3 WHERE b3.series = b.series
        AND b3.season = b.season AND b3.round = b.round AND b3.session = b.session
        AND b3.best_lap_seconds < b.best_lap_seconds) AS interval_seconds
FROM best b
"""

SECTOR_GAP_TO_POLE_SQL = f"""
WITH {CURRENT_LAPS_CTE},
b AS (
    SELECT {SK}, Driver, min({nn('Sector1Time_seconds')}) AS s1, min({nn('Sector2Time_seconds')}) AS s2,
        min({nn('Sector3Time_seconds')}) AS s3
    FROM cur GROUP BY {SK}, Driver
),
g AS (
    SELECT *, s1 - min(s1) OVER (PARTITION BY {SK}) AS g1, s2 - min(s2) OVER (PARTITION BY {SK}) AS g2,
        s3 - min(s3) OVER (PARTITION BY {SK}) AS g3
    FROM b WHERE s1 IS NOT NULL OR s2 IS NOT NULL OR s3 IS NOT NULL
)
SELECT {STAGED_SESSION}, Driver AS driver_code, g1 AS gap_sector1_seconds, g2 AS gap_sector2_seconds,
    g3 AS gap_sector3_seconds, g1 + g2 + g3 AS total_sector_gap_seconds
FROM g
"""

STINT_DEGRADATION_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(Stint AS INTEGER) AS stint, count(*) AS laps,
    CASE WHEN var_pop(TyreLife) > 0 THEN regr_slope(LapTime_seconds, TyreLife) END AS slope_seconds_per_lap,
    CASE WHEN var_pop(TyreLife) > 0 THEN regr_intercept(LapTime_seconds, TyreLife) END AS intercept_seconds
FROM cur
WHERE {LEGAL} AND {nn('Stint')} IS NOT NULL AND {nn('TyreLife')} IS NOT NULL
GROUP BY {SK}, Driver, Stint
HAVING count(*) >= 3
"""

LAP_TIME_CONSISTENCY_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, count(*) AS legal_laps, avg(LapTime_seconds) AS mean_lap_seconds,
    stddev_samp(LapTime_seconds) AS stddev_lap_seconds, max(LapTime_seconds) - min(LapTime_seconds) AS spread_seconds
FROM cur WHERE {LEGAL}
GROUP BY {SK}, Driver
HAVING count(*) >= 2
"""

SPEED_TRAP_RANKING_SQL = f"""
WITH {CURRENT_LAPS_CTE},
per AS (
    SELECT {SK}, Driver, max({nn('SpeedI1')}) AS I1, max({nn('SpeedI2')}) AS I2,
        max({nn('SpeedFL')}) AS FL, max({nn('SpeedST')}) AS ST
    FROM cur GROUP BY {SK}, Driver
),
long AS (
    SELECT {SK}, Driver, 'I1' AS trap, I1 AS speed_kph FROM per
    UNION ALL SELECT {SK}, Driver, 'I2', I2 FROM per
    UNION ALL SELECT {SK}, Driver, 'FL', FL FROM per
    UNION ALL SELECT {SK}, Driver, 'ST', ST FROM per
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {SK}, trap ORDER BY speed_kph DESC, Driver) AS rk
    FROM long WHERE speed_kph IS NOT NULL
)
SELECT {STAGED_SESSION}, trap, CAST(rk AS INTEGER) AS rank, Driver AS driver_code, speed_kph
FROM ranked WHERE rk <= 3
"""

DELETED_LAPS_REPORT_SQL = f"""
WITH {CURRENT_LAPS_CTE},
d AS (
    SELECT *, CASE WHEN r IS NULL OR r = '' THEN 'UNSPECIFIED' ELSE r END AS reason
    FROM (SELECT *, upper(trim(regexp_replace(DeletedReason, '\\s+', ' ', 'g'))) AS r
          FROM cur WHERE Deleted IS NOT NULL AND Deleted <> 0)
),
totals AS (SELECT {SK}, count(*) AS deleted_laps, count(DISTINCT Driver) AS drivers_affected FROM d GROUP BY {SK}),
reasons AS (
    SELECT {SK}, reason, count(*) AS n,
        row_number() OVER (PARTITION BY {SK} ORDER BY count(*) DESC, reason) AS rk
    FROM d GROUP BY {SK}, reason
)
SELECT t.series, t.season, CAST(t.round AS INTEGER) AS round_number, t.session AS session_name,
    t.deleted_laps, t.drivers_affected, r.reason AS top_reason, r.n AS top_reason_laps
FROM totals t JOIN reasons r ON t.series = r.series AND t.season = r.season AND t.round = r.round
    AND t.session = r.session AND r.rk = 1
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH rows AS (
    SELECT 'lap_times' AS table_name, {SK}, ingested_at FROM lap_times
    UNION ALL SELECT 'car_telemetry', {SK}, ingested_at FROM car_telemetry
),
delays AS (
    SELECT r.table_name, r.series, r.season, r.round, r.session,
        (epoch_us(r.ingested_at) - epoch_us(s.scheduled_end)) / 1e6 AS delay
    FROM rows r JOIN timing_sessions s ON r.series = s.series AND r.season = s.season
        AND r.round = s.round AND r.session = s.session
)
SELECT table_name, {STAGED_SESSION}, count(*) AS late_rows, max(delay) AS max_delay_seconds
FROM delays WHERE delay > 3600
GROUP BY table_name, {SK}
"""

CIRCUIT_YEAR_OVER_YEAR_SQL = f"""
WITH {CURRENT_LAPS_CTE},
poles AS (SELECT {SK}, min(LapTime_seconds) AS p FROM cur WHERE {TIMED} GROUP BY {SK}),
j AS (
    SELECT p.series, s.circuit_id, c.circuit_name, p.session AS session_name, p.season,
        CAST(p.round AS INTEGER) AS round_number, p.p AS pole_lap_time_seconds
    FROM poles p JOIN timing_sessions s ON p.series = s.series AND p.season = s.season AND p.round = s.round
        AND p.session = s.session
    LEFT JOIN circuits c ON c.circuit_id = s.circuit_id
)
SELECT *, pole_lap_time_seconds - lag(pole_lap_time_seconds) OVER (
    PARTITION BY series, circuit_id, session_name ORDER BY season, round_number) AS change_seconds
FROM j
"""

DRIVER_FORM_BY_SEASON_SQL = f"""
WITH {CURRENT_LAPS_CTE},
best AS (SELECT {SK}, Driver, min(LapTime_seconds) AS t FROM cur WHERE {TIMED} GROUP BY {SK}, Driver),
g AS (SELECT Driver, season, 100.0 * (t / min(t) OVER (PARTITION BY {SK}) - 1.0) AS gap_pct FROM best)
SELECT Driver AS driver_code, season, count(*) AS sessions, avg(gap_pct) AS mean_gap_pct,
    min(gap_pct) AS best_gap_pct, count(*) FILTER (WHERE gap_pct = 0) AS poles
FROM g GROUP BY Driver, season
"""

POLE_DEFINITION_CONFLICTS_SQL = f"""
WITH {CURRENT_LAPS_CTE}, {POLE_DRIVER_CTE},
best AS (SELECT {SK}, Driver, min(LapTime_seconds) AS t FROM cur WHERE {TIMED} GROUP BY {SK}, Driver),
flag AS (
    SELECT series, season, CAST(round AS INTEGER) AS round_number, session AS session_name,
        string_agg(Driver, ', ' ORDER BY Driver) AS flagged_codes, list(Driver) AS codes, min(t) AS least
    FROM (SELECT *, min(t) OVER (PARTITION BY {SK}) AS m FROM best) WHERE t = m
    GROUP BY series, season, round, session
)
SELECT f.series, f.season, f.round_number, f.session_name, f.flagged_codes,
    p.driver_code AS compared_code, p.lap_time_seconds - f.least AS legal_gap_seconds
FROM flag f LEFT JOIN pole p ON f.series = p.series AND f.season = p.season
    AND f.round_number = p.round_number AND f.session_name = p.session_name
WHERE p.driver_code IS NULL OR NOT list_contains(f.codes, p.driver_code)
"""

CHECK_SINGLE_SESSION_SQL = f"""
SELECT count(*) AS session_count FROM (SELECT DISTINCT {SK} FROM lap_times) HAVING count(*) > 1
"""

CHECK_SESSION_CATALOG_SQL = f"""
WITH l AS (SELECT DISTINCT {SK} FROM lap_times)
SELECT coalesce(l.series, s.series) AS series, coalesce(l.season, s.season) AS season,
    CAST(coalesce(l.round, s.round) AS INTEGER) AS round_number, coalesce(l.session, s.session) AS session_name,
    CASE WHEN s.session_key IS NULL THEN 'no_catalog_entry' ELSE 'no_laps' END AS problem, s.session_key
FROM l FULL OUTER JOIN timing_sessions s ON l.series = s.series AND l.season = s.season
    AND l.round = s.round AND l.session = s.session
WHERE l.series IS NULL OR s.series IS NULL
"""

CHECK_SECTOR_SUM_SQL = f"""
WITH {CURRENT_LAPS_CTE},
s AS (
    SELECT series || '-' || CAST(season AS VARCHAR) || '-' || round || '-' || session || '-' || Driver
            || '-' || CAST(CAST(LapNumber AS INTEGER) AS VARCHAR) AS lap_id,
        {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number,
        {nn('LapTime_seconds')} AS t, {nn('Sector1Time_seconds')} AS a, {nn('Sector2Time_seconds')} AS b,
        {nn('Sector3Time_seconds')} AS c
    FROM cur
)
SELECT lap_id, series, season, round_number, session_name, driver_code, lap_number, t AS lap_time_seconds,
    a + b + c AS sector_sum_seconds, a + b + c - t AS difference_seconds
FROM s WHERE t IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND abs(a + b + c - t) > 0.05
"""

THEORETICAL_BEST_LAP_SQL = f"""
WITH {CURRENT_LAPS_CTE},
b AS (
    SELECT {SK}, Driver, min({nn('Sector1Time_seconds')}) AS s1, min({nn('Sector2Time_seconds')}) AS s2,
        min({nn('Sector3Time_seconds')}) AS s3, min(LapTime_seconds) FILTER (WHERE {TIMED}) AS best
    FROM cur GROUP BY {SK}, Driver
)
SELECT {STAGED_SESSION}, Driver AS driver_code, s1 AS best_sector1_seconds, s2 AS best_sector2_seconds,
    s3 AS best_sector3_seconds, s1 + s2 + s3 AS ideal_lap_seconds, best AS best_lap_seconds,
    best - (s1 + s2 + s3) AS potential_gain_seconds
FROM b
"""

TYRE_COMPOUND_PACE_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, coalesce(nullif(upper(trim(Compound)), ''), 'UNKNOWN') AS compound, count(*) AS legal_laps,
    min(LapTime_seconds) AS best_lap_seconds, median(LapTime_seconds) AS median_lap_seconds,
    count(DISTINCT Driver) AS drivers
FROM cur WHERE {LEGAL}
GROUP BY {SK}, coalesce(nullif(upper(trim(Compound)), ''), 'UNKNOWN')
"""

TRACK_EVOLUTION_SQL = f"""
WITH {CURRENT_LAPS_CTE},
w AS (
    SELECT *, CAST(floor(LapStartTime_seconds / 600.0) AS INTEGER) AS window_index
    FROM cur WHERE {LEGAL} AND {nn('LapStartTime_seconds')} IS NOT NULL
)
SELECT {STAGED_SESSION}, window_index, count(*) AS legal_laps, min(LapTime_seconds) AS best_lap_seconds,
    first(Driver ORDER BY LapTime_seconds, Driver) AS best_driver_code
FROM w GROUP BY {SK}, window_index
"""
