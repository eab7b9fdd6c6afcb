"""DuckDB SQL stating what the grid, delta and segment fact jobs return, used to test them.

The as-of match is written here as a brute-force search (every grid point against
every sample of its trace), independent of the interval ownership the Spark job uses.
"""

from lapdelta.plans.laps_sql import POLE_DRIVER_CTE, STAGED_SESSION, TIMED, nn
from lapdelta.plans.telemetry_sql import BEST_SAMPLES_CTE

LAP = "series, season, round, session, Driver, LapNumber"

GRID_CTE = f"""
{BEST_SAMPLES_CTE},
tr AS (
    SELECT series, season, round, session, Driver, LapNumber,
        {nn('Distance')} AS d, {nn('Time_seconds')} AS t, {nn('Speed')} AS v,
        row_number() OVER (PARTITION BY {LAP} ORDER BY Time_seconds NULLS FIRST, Distance NULLS FIRST,
            Speed NULLS FIRST, Throttle NULLS FIRST, Brake NULLS FIRST, nGear NULLS FIRST, RPM NULLS FIRST,
            DRS NULLS FIRST) AS raw_order
    FROM best_samples
),
tr_len AS (
    SELECT *, max(d) OVER (PARTITION BY {LAP}) AS lap_len
    FROM tr WHERE d IS NOT NULL AND t IS NOT NULL
),
tr_pos AS (
    SELECT *, d / lap_len AS p,
        row_number() OVER (PARTITION BY {LAP} ORDER BY raw_order) AS idx
    FROM tr_len WHERE lap_len > 0
),
tr_next AS (
    SELECT *, lead(p) OVER (PARTITION BY {LAP} ORDER BY idx) AS p1,
        lead(t) OVER (PARTITION BY {LAP} ORDER BY idx) AS t1
    FROM tr_pos
),
means AS (
    SELECT series, season, round, session,
        CAST(sum(CAST(lap_len AS DECIMAL(38, 9))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS reference_lap_distance_m
    FROM (SELECT series, season, round, session, Driver, max(d) AS lap_len FROM tr GROUP BY ALL)
    WHERE lap_len IS NOT NULL
    GROUP BY series, season, round, session
),
points AS (SELECT CAST(range AS INTEGER) AS k, CAST(range AS DOUBLE) / CAST(500 AS DOUBLE) AS g FROM range(0, 501)),
candidates AS (
    SELECT s.*, pt.k, pt.g,
        row_number() OVER (PARTITION BY s.series, s.season, s.round, s.session, s.Driver, s.LapNumber, pt.k
            ORDER BY s.p DESC, s.idx DESC) AS rk
    FROM tr_next s JOIN points pt ON s.p <= pt.g
),
anchored AS (
    SELECT *, CASE WHEN p1 IS NULL THEN t ELSE t + (t1 - t) * ((g - p) / nullif(p1 - p, 0)) END AS e
    FROM candidates WHERE rk = 1
),
grid AS (
    SELECT a.series, a.season, CAST(a.round AS INTEGER) AS round_number, a.session AS session_name,
        a.Driver AS driver_code, a.k AS grid_index, a.g AS grid_relative_position,
        a.g * m.reference_lap_distance_m AS nominal_distance_m, a.v AS speed_kph,
        a.e AS elapsed_seconds_at_grid
    FROM anchored a LEFT JOIN means m
        ON a.series = m.series AND a.season = m.season AND a.round = m.round AND a.session = m.session
    WHERE a.e IS NOT NULL
)"""

RESAMPLE_TO_GRID_SQL = f"WITH {GRID_CTE} SELECT * FROM grid"

DELTA_CTE = f"""
{GRID_CTE}, {POLE_DRIVER_CTE},
pole_trace AS (
    SELECT g.series, g.season, g.round_number, g.session_name, g.grid_index,
        g.elapsed_seconds_at_grid AS pole_elapsed_seconds, g.speed_kph AS pole_speed_kph
    FROM grid g JOIN pole p ON g.series = p.series AND g.season = p.season
        AND g.round_number = p.round_number AND g.session_name = p.session_name
        AND g.driver_code = p.driver_code
),
delta AS (
    SELECT g.series, g.season, g.round_number, g.session_name, g.driver_code, g.grid_index,
        g.grid_relative_position, g.nominal_distance_m, g.elapsed_seconds_at_grid,
        pt.pole_elapsed_seconds, g.speed_kph, pt.pole_speed_kph,
        g.elapsed_seconds_at_grid - pt.pole_elapsed_seconds AS delta_to_pole_seconds,
        g.speed_kph - pt.pole_speed_kph AS speed_delta_kph,
        (g.elapsed_seconds_at_grid - pt.pole_elapsed_seconds) - lag(g.elapsed_seconds_at_grid - pt.pole_elapsed_seconds)
            OVER (PARTITION BY g.series, g.season, g.round_number, g.session_name, g.driver_code
                  ORDER BY g.grid_index) AS delta_change_seconds
    FROM grid g JOIN pole_trace pt ON g.series = pt.series AND g.season = pt.season
        AND g.round_number = pt.round_number AND g.session_name = pt.session_name
        AND g.grid_index = pt.grid_index
)"""

DELTA_TO_POLE_SQL = f"WITH {DELTA_CTE} SELECT * FROM delta"

FINAL_DELTA_CTE = """
final AS (
    SELECT series, season, round_number, session_name, driver_code,
        max(grid_index) AS last_grid_index,
        arg_max(delta_to_pole_seconds, grid_index) AS interpolated_gap_seconds
    FROM delta GROUP BY series, season, round_number, session_name, driver_code
)"""

FINAL_DELTA_SQL = f"WITH {DELTA_CTE}, {FINAL_DELTA_CTE} SELECT * FROM final"

LAP_FIGURES_CTE = f"""
best_time AS (
    SELECT {STAGED_SESSION}, Driver AS driver_code, min(LapTime_seconds) AS lap_time_seconds
    FROM cur WHERE {TIMED} GROUP BY series, season, round, session, Driver
),
pole_time AS (
    SELECT {STAGED_SESSION}, min(LapTime_seconds) AS pole_lap_time_seconds
    FROM cur WHERE {TIMED} GROUP BY series, season, round, session
),
teams AS (
    SELECT {STAGED_SESSION}, Driver AS driver_code, min(Team) AS team
    FROM cur GROUP BY series, season, round, session, Driver
)"""

FACT_CTE = f"""
{DELTA_CTE}, {LAP_FIGURES_CTE},
rolled AS (
    SELECT series, season, round_number, session_name, driver_code,
        CAST(floor(nominal_distance_m / 100.0) * 100 AS INTEGER) AS segment_start_m,
        sum(coalesce(delta_change_seconds, 0.0)) AS delta_change_seconds,
        arg_max(delta_to_pole_seconds, grid_index) AS cumulative_delta_seconds,
        avg(speed_kph) AS avg_speed_kph,
        avg(pole_speed_kph) AS pole_avg_speed_kph,
        min(speed_kph) AS min_speed_kph,
        count(*) AS grid_points
    FROM delta GROUP BY ALL
),
fact AS (
    SELECT r.series || '-' || CAST(r.season AS VARCHAR) || '-' || CAST(r.round_number AS VARCHAR) || '-'
            || r.session_name || '-' || r.driver_code || '-' || CAST(r.segment_start_m AS VARCHAR) AS gap_id,
        r.series, r.season, r.round_number, r.session_name, r.driver_code, tm.team,
        r.segment_start_m, r.segment_start_m + 100 AS segment_end_m,
        r.delta_change_seconds, r.cumulative_delta_seconds, r.avg_speed_kph, r.pole_avg_speed_kph,
        r.avg_speed_kph - r.pole_avg_speed_kph AS speed_delta_kph, r.min_speed_kph,
        b.lap_time_seconds, pt.pole_lap_time_seconds,
        b.lap_time_seconds - pt.pole_lap_time_seconds AS total_gap_seconds,
        b.lap_time_seconds = pt.pole_lap_time_seconds AS is_pole_sitter,
        r.grid_points
    FROM rolled r
    LEFT JOIN teams tm ON r.series = tm.series AND r.season = tm.season AND r.round_number = tm.round_number
        AND r.session_name = tm.session_name AND r.driver_code = tm.driver_code
    LEFT JOIN best_time b ON r.series = b.series AND r.season = b.season AND r.round_number = b.round_number
        AND r.session_name = b.session_name AND r.driver_code = b.driver_code
    LEFT JOIN pole_time pt ON r.series = pt.series AND r.season = pt.season
        AND r.round_number = pt.round_number AND r.session_name = pt.session_name
)"""

SEGMENT_GAP_FACT_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"
