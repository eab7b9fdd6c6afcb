"""DuckDB SQL stating what the telemetry jobs return, used to test them."""

from lapdelta.plans.laps_sql import BEST_LAP_CTE, CURRENT_LAPS_CTE, STAGED_SESSION, nn

LAP_KEY = "series, season, round, session, Driver, LapNumber"
CHANNELS = "Distance, Time_seconds, Speed, Throttle, Brake, nGear, RPM, DRS"
TRACE_ORDER = (
    "Time_seconds NULLS FIRST, Distance NULLS FIRST, Speed NULLS FIRST, Throttle NULLS FIRST, "
    "Brake NULLS FIRST, nGear NULLS FIRST, RPM NULLS FIRST, DRS NULLS FIRST"
)

# Distinct samples of every lap, numbered in trace order.
SAMPLES_CTE = f"""
uniq AS (SELECT DISTINCT {LAP_KEY}, {CHANNELS} FROM car_telemetry),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {LAP_KEY} ORDER BY {TRACE_ORDER}) AS sample_index
    FROM uniq
)"""

STAGE_TELEMETRY_SQL = f"""
WITH {SAMPLES_CTE}
SELECT
    series || '-' || CAST(season AS VARCHAR) || '-' || round || '-' || session || '-' || Driver
        || '-' || CAST(CAST(LapNumber AS INTEGER) AS VARCHAR) || '-' || CAST(sample_index AS VARCHAR)
        AS telemetry_sample_id,
    {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number, sample_index,
    {nn('Distance')} AS distance_m, {nn('Time_seconds')} AS elapsed_seconds, {nn('Speed')} AS speed_kph,
    {nn('Throttle')} AS throttle_pct, Brake AS is_braking, nGear AS gear, {nn('RPM')} AS rpm, DRS AS drs
FROM numbered
"""

# Raw samples of each driver's best lap, resent copies once.
BEST_SAMPLES_CTE = f"""
{CURRENT_LAPS_CTE}, {BEST_LAP_CTE},
best_samples AS (
    SELECT DISTINCT t.series, t.season, t.round, t.session, t.Driver, t.LapNumber,
        t.Distance, t.Time_seconds, t.Speed, t.Throttle, t.Brake, t.nGear, t.RPM, t.DRS
    FROM car_telemetry t
    JOIN best b ON t.series = b.series AND t.season = b.season AND t.round = b.round
        AND t.session = b.session AND t.Driver = b.Driver AND t.LapNumber = b.LapNumber
)"""

LAND_BEST_LAP_TELEMETRY_SQL = f"WITH {BEST_SAMPLES_CTE} SELECT * FROM best_samples"

LENGTHS_CTE = f"""
lengths AS (
    SELECT series, season, round, session, Driver, max({nn('Distance')}) AS lap_distance_m
    FROM best_samples GROUP BY series, season, round, session, Driver
    HAVING max({nn('Distance')}) IS NOT NULL
),
means AS (
    SELECT series, season, round, session,
        CAST(sum(CAST(lap_distance_m AS DECIMAL(38, 9))) AS DOUBLE) / CAST(count(*) AS DOUBLE)
            AS reference_lap_distance_m,
        count(*) AS drivers_measured
    FROM lengths GROUP BY series, season, round, session
)"""

LAP_LENGTH_SQL = f"""
WITH {BEST_SAMPLES_CTE}, {LENGTHS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, lap_distance_m FROM lengths
"""

MEAN_LAP_LENGTH_SQL = f"""
WITH {BEST_SAMPLES_CTE}, {LENGTHS_CTE}
SELECT {STAGED_SESSION}, reference_lap_distance_m, drivers_measured FROM means
"""

CHECK_TRACE_DURATION_SQL = f"""
WITH {CURRENT_LAPS_CTE},
ends AS (
    SELECT {LAP_KEY}, max(Time_seconds) AS trace_end_seconds
    FROM car_telemetry
    WHERE NOT isnan(Distance) AND NOT isnan(Time_seconds)
    GROUP BY {LAP_KEY}
)
SELECT c.series, c.season, CAST(c.round AS INTEGER) AS round_number, c.session AS session_name,
    c.Driver AS driver_code, CAST(c.LapNumber AS INTEGER) AS lap_number,
    c.LapTime_seconds AS lap_time_seconds, e.trace_end_seconds,
    e.trace_end_seconds - c.LapTime_seconds AS difference_seconds
FROM cur c JOIN ends e
    ON c.series = e.series AND c.season = e.season AND c.round = e.round AND c.session = e.session
    AND c.Driver = e.Driver AND c.LapNumber = e.LapNumber
WHERE c.LapTime_seconds IS NOT NULL AND NOT isnan(c.LapTime_seconds)
    AND abs(e.trace_end_seconds - c.LapTime_seconds) > 0.01
"""

CHECK_DISTANCE_MONOTONIC_SQL = f"""
WITH {SAMPLES_CTE},
clean AS (
    SELECT {LAP_KEY}, sample_index, {nn('Distance')} AS d, {nn('Time_seconds')} AS t FROM numbered
),
lagged AS (
    SELECT *, lag(d) OVER (PARTITION BY {LAP_KEY} ORDER BY sample_index) AS previous_distance_m
    FROM clean WHERE d IS NOT NULL AND t IS NOT NULL
)
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number,
    t AS elapsed_seconds, d AS distance_m, previous_distance_m
FROM lagged WHERE d < previous_distance_m
"""
