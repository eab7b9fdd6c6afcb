"""DuckDB SQL stating what the trace analytics return, used to test them."""

from lapdelta.plans.gaps_sql import GRID_CTE
from lapdelta.plans.laps_sql import STAGED_SESSION
from lapdelta.plans.telemetry_sql import BEST_SAMPLES_CTE, LENGTHS_CTE, SAMPLES_CTE

LAP = "series, season, round, session, Driver, LapNumber"
RAW_ORDER = (
    "Time_seconds NULLS FIRST, Distance NULLS FIRST, Speed NULLS FIRST, Throttle NULLS FIRST, "
    "Brake NULLS FIRST, nGear NULLS FIRST, RPM NULLS FIRST, DRS NULLS FIRST"
)


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


TRACE_CTE = f"""
{BEST_SAMPLES_CTE},
trace AS (
    SELECT {LAP}, {_nn('Distance')} AS d, {_nn('Time_seconds')} AS t, {_nn('Speed')} AS v,
        {_nn('Throttle')} AS thr, Brake AS brk, nGear AS gear, {_nn('RPM')} AS rpm, DRS AS drs,
        row_number() OVER (PARTITION BY {LAP} ORDER BY {RAW_ORDER}) AS raw_order
    FROM best_samples
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY {LAP} ORDER BY raw_order) AS i
    FROM trace WHERE d IS NOT NULL AND t IS NOT NULL
),
held AS (
    SELECT *, lead(d) OVER (PARTITION BY {LAP} ORDER BY i) - d AS held_m,
        lead(t) OVER (PARTITION BY {LAP} ORDER BY i) - t AS held_s
    FROM ordered
)"""

DRS_OPEN_DISTANCE_SQL = f"""
WITH {TRACE_CTE},
flags AS (
    SELECT *, coalesce(drs IN (10, 12, 14), false) AS open,
        coalesce(lag(coalesce(drs IN (10, 12, 14), false)) OVER (PARTITION BY {LAP} ORDER BY i), false) AS prev_open
    FROM held
)
SELECT {STAGED_SESSION}, Driver AS driver_code,
    coalesce(sum(held_m) FILTER (WHERE open), 0.0) AS drs_open_m,
    count(*) FILTER (WHERE open AND NOT prev_open) AS drs_activations
FROM flags GROUP BY {LAP}
HAVING count(drs) > 0
"""

BRAKING_ZONES_SQL = f"""
WITH {TRACE_CTE},
flags AS (
    SELECT *, coalesce(brk, false) AS b,
        coalesce(lag(coalesce(brk, false)) OVER (PARTITION BY {LAP} ORDER BY i), false) AS pb
    FROM ordered
),
runs AS (
    SELECT *, sum(CASE WHEN b AND NOT pb THEN 1 ELSE 0 END) OVER (PARTITION BY {LAP} ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS zone
    FROM flags
)
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(zone AS INTEGER) AS zone_number,
    arg_min(d, i) AS start_distance_m, arg_max(d, i) AS end_distance_m, arg_min_null(v, i) AS entry_speed_kph,
    min(v) AS min_speed_kph, arg_max(t, i) - arg_min(t, i) AS duration_seconds
FROM runs WHERE b
GROUP BY {LAP}, zone
"""

FULL_THROTTLE_SHARE_SQL = f"""
WITH {TRACE_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, max(t) - min(t) AS trace_seconds,
    coalesce(sum(held_s) FILTER (WHERE thr >= 99), 0.0) AS full_throttle_seconds,
    coalesce(sum(held_s) FILTER (WHERE thr >= 99), 0.0) / (max(t) - min(t)) AS full_throttle_share
FROM held GROUP BY {LAP}
HAVING max(t) - min(t) > 0
"""

GEAR_TIME_DISTRIBUTION_SQL = f"""
WITH {TRACE_CTE},
spans AS (SELECT *, max(t) OVER (PARTITION BY {LAP}) - min(t) OVER (PARTITION BY {LAP}) AS span FROM held)
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(coalesce(gear, -1) AS BIGINT) AS gear,
    coalesce(sum(held_s), 0.0) AS seconds,
    CASE WHEN max(span) <> 0 THEN coalesce(sum(held_s), 0.0) / max(span) END AS share
FROM spans GROUP BY {LAP}, coalesce(gear, -1)
"""

SPEED_AT_DISTANCE_MARKS_SQL = f"""
WITH {SAMPLES_CTE},
s AS (
    SELECT {LAP}, sample_index AS i, {_nn('Distance')} AS d, {_nn('Time_seconds')} AS t, {_nn('Speed')} AS v
    FROM numbered
),
c AS (SELECT *, max(d) OVER (PARTITION BY {LAP}) AS dmax FROM s WHERE d IS NOT NULL AND t IS NOT NULL),
marks AS (
    SELECT DISTINCT {LAP}, CAST(m.range AS INTEGER) * 100 AS mark_m
    FROM c, range(0, CAST(floor(c.dmax / 100.0) AS BIGINT) + 1) m
    WHERE c.dmax >= 0
),
cand AS (
    SELECT mk.*, c.d, c.t, c.v,
        row_number() OVER (PARTITION BY mk.series, mk.season, mk.round, mk.session, mk.Driver, mk.LapNumber,
            mk.mark_m ORDER BY c.d DESC, c.i DESC) AS rk
    FROM marks mk JOIN c ON mk.series = c.series AND mk.season = c.season AND mk.round = c.round
        AND mk.session = c.session AND mk.Driver = c.Driver AND mk.LapNumber = c.LapNumber AND c.d <= mk.mark_m
)
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number, mark_m,
    d AS sample_distance_m, t AS sample_time_seconds, v AS speed_kph
FROM cand WHERE rk = 1
"""

S4 = "series, season, round_number, session_name"

FASTEST_DRIVER_PER_SEGMENT_SQL = f"""
WITH {GRID_CTE},
seg AS (SELECT *, CAST(floor(nominal_distance_m / 100.0) * 100 AS INTEGER) AS segment_start_m FROM grid),
ends AS (SELECT {S4}, segment_start_m, max(grid_index) AS end_index FROM seg GROUP BY ALL),
bounds AS (
    SELECT *, coalesce(lag(end_index) OVER (PARTITION BY {S4} ORDER BY segment_start_m), 0) AS start_index
    FROM ends
),
times AS (
    SELECT b.series, b.season, b.round_number, b.session_name, b.segment_start_m, ge.driver_code,
        ge.elapsed_seconds_at_grid - gs.elapsed_seconds_at_grid AS segment_seconds
    FROM bounds b
    JOIN grid ge ON ge.series = b.series AND ge.season = b.season AND ge.round_number = b.round_number
        AND ge.session_name = b.session_name AND ge.grid_index = b.end_index
    JOIN grid gs ON gs.series = b.series AND gs.season = b.season AND gs.round_number = b.round_number
        AND gs.session_name = b.session_name AND gs.grid_index = b.start_index AND gs.driver_code = ge.driver_code
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {S4}, segment_start_m ORDER BY segment_seconds, driver_code) AS rk,
        count(*) OVER (PARTITION BY {S4}, segment_start_m) AS drivers_compared
    FROM times
)
SELECT {S4}, segment_start_m, driver_code, segment_seconds, drivers_compared FROM ranked WHERE rk = 1
"""

DRIVER_VS_DRIVER_DELTA_SQL = f"""
WITH {GRID_CTE},
traced AS (SELECT driver_code, count(*) AS n FROM (SELECT DISTINCT {S4}, driver_code FROM grid) GROUP BY driver_code),
top AS (SELECT driver_code, row_number() OVER (ORDER BY n DESC, driver_code) AS rk FROM traced),
a AS (SELECT g.* FROM grid g JOIN top t ON g.driver_code = t.driver_code AND t.rk = 1),
b AS (SELECT g.* FROM grid g JOIN top t ON g.driver_code = t.driver_code AND t.rk = 2)
SELECT a.series, a.season, a.round_number, a.session_name, a.driver_code AS driver_a, b.driver_code AS driver_b,
    a.grid_index, a.nominal_distance_m, a.elapsed_seconds_at_grid AS elapsed_a_seconds,
    b.elapsed_seconds_at_grid AS elapsed_b_seconds,
    a.elapsed_seconds_at_grid - b.elapsed_seconds_at_grid AS delta_seconds
FROM a JOIN b ON a.series = b.series AND a.season = b.season AND a.round_number = b.round_number
    AND a.session_name = b.session_name AND a.grid_index = b.grid_index
"""

# Every timed lap's trace on the grid, searched directly as for best laps.
ALL_LAPS_GRID_CTE = f"""
{BEST_SAMPLES_CTE}, {LENGTHS_CTE},
timed_samples AS (
    SELECT DISTINCT t.series, t.season, t.round, t.session, t.Driver, t.LapNumber,
        t.Distance, t.Time_seconds, t.Speed, t.Throttle, t.Brake, t.nGear, t.RPM, t.DRS
    FROM car_telemetry t
    JOIN cur c ON t.series = c.series AND t.season = c.season AND t.round = c.round
        AND t.session = c.session AND t.Driver = c.Driver AND t.LapNumber = c.LapNumber
    WHERE c.LapTime_seconds IS NOT NULL AND NOT isnan(c.LapTime_seconds)
),
atr AS (
    SELECT {LAP}, {_nn('Distance')} AS d, {_nn('Time_seconds')} AS t, {_nn('Speed')} AS v,
        row_number() OVER (PARTITION BY {LAP} ORDER BY {RAW_ORDER}) AS raw_order
    FROM timed_samples
),
alen AS (SELECT *, max(d) OVER (PARTITION BY {LAP}) AS lap_len FROM atr WHERE d IS NOT NULL AND t IS NOT NULL),
apos AS (
    SELECT *, d / lap_len AS p, row_number() OVER (PARTITION BY {LAP} ORDER BY raw_order) AS idx
    FROM alen WHERE lap_len > 0
),
anext AS (
    SELECT *, lead(p) OVER (PARTITION BY {LAP} ORDER BY idx) AS p1, lead(t) OVER (PARTITION BY {LAP} ORDER BY idx) AS t1
    FROM apos
),
apoints AS (SELECT CAST(range AS INTEGER) AS k, CAST(range AS DOUBLE) / CAST(500 AS DOUBLE) AS g FROM range(0, 501)),
acand AS (
    SELECT s.*, pt.k, pt.g,
        row_number() OVER (PARTITION BY s.series, s.season, s.round, s.session, s.Driver, s.LapNumber, pt.k
            ORDER BY s.p DESC, s.idx DESC) AS rk
    FROM anext s JOIN apoints pt ON s.p <= pt.g
),
aanch AS (
    SELECT *, CASE WHEN p1 IS NULL THEN t ELSE t + (t1 - t) * ((g - p) / nullif(p1 - p, 0)) END AS e
    FROM acand WHERE rk = 1
),
all_grid AS (
    SELECT a.series, a.season, CAST(a.round AS INTEGER) AS round_number, a.session AS session_name,
        a.Driver AS driver_code, CAST(a.LapNumber AS INTEGER) AS lap_number, a.k AS grid_index,
        a.g AS grid_relative_position, a.g * m.reference_lap_distance_m AS nominal_distance_m,
        a.v AS speed_kph, a.e AS elapsed_seconds_at_grid
    FROM aanch a LEFT JOIN means m
        ON a.series = m.series AND a.season = m.season AND a.round = m.round AND a.session = m.session
    WHERE a.e IS NOT NULL
)"""

ALL_LAPS_GRID_SQL = f"WITH {ALL_LAPS_GRID_CTE} SELECT * FROM all_grid"

LAP_DELTA_TO_OWN_BEST_SQL = f"""
WITH {ALL_LAPS_GRID_CTE},
best_grid AS (
    SELECT g.* FROM all_grid g
    JOIN best b ON g.series = b.series AND g.season = b.season AND g.round_number = CAST(b.round AS INTEGER)
        AND g.session_name = b.session AND g.driver_code = b.Driver AND g.lap_number = CAST(b.LapNumber AS INTEGER)
),
d AS (
    SELECT g.series, g.season, g.round_number, g.session_name, g.driver_code, g.lap_number, g.grid_index,
        g.elapsed_seconds_at_grid - bg.elapsed_seconds_at_grid AS delta
    FROM all_grid g JOIN best_grid bg ON g.series = bg.series AND g.season = bg.season
        AND g.round_number = bg.round_number AND g.session_name = bg.session_name
        AND g.driver_code = bg.driver_code AND g.grid_index = bg.grid_index
)
SELECT series, season, round_number, session_name, driver_code, lap_number, count(*) AS common_points,
    arg_max(delta, grid_index) AS finish_delta_seconds, max(delta) AS worst_delta_seconds,
    CAST(arg_min(grid_index, (-delta, grid_index)) AS INTEGER) AS worst_grid_index
FROM d GROUP BY series, season, round_number, session_name, driver_code, lap_number
"""

TELEMETRY_SAMPLING_GAPS_SQL = f"""
WITH {SAMPLES_CTE},
s AS (
    SELECT {LAP}, sample_index, {_nn('Distance')} AS d, {_nn('Time_seconds')} AS t FROM numbered
),
n AS (
    SELECT *, lead(t) OVER (PARTITION BY {LAP} ORDER BY sample_index) AS nt,
        lead(d) OVER (PARTITION BY {LAP} ORDER BY sample_index) AS nd
    FROM s WHERE d IS NOT NULL AND t IS NOT NULL
)
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number, t AS gap_start_seconds,
    nt - t AS gap_seconds, d AS gap_start_m
FROM n WHERE nt - t > 0.5
"""

TRACE_COVERAGE_CHECK_SQL = f"""
WITH {BEST_SAMPLES_CTE},
traced AS (SELECT DISTINCT {LAP} FROM car_telemetry),
keys AS (
    SELECT {LAP} FROM cur UNION SELECT {LAP} FROM traced
    UNION SELECT series, season, round, session, NULL, NULL FROM lap_times
),
flags AS (
    SELECT k.*,
        EXISTS (SELECT 1 FROM traced t WHERE t.series = k.series AND t.season = k.season AND t.round = k.round
            AND t.session = k.session AND t.Driver = k.Driver AND t.LapNumber = k.LapNumber) AS is_traced,
        EXISTS (SELECT 1 FROM cur c WHERE c.series = k.series AND c.season = k.season AND c.round = k.round
            AND c.session = k.session AND c.Driver = k.Driver AND c.LapNumber = k.LapNumber) AS is_lap,
        EXISTS (SELECT 1 FROM cur c WHERE c.series = k.series AND c.season = k.season AND c.round = k.round
            AND c.session = k.session AND c.Driver = k.Driver AND c.LapNumber = k.LapNumber
            AND c.LapTime_seconds IS NOT NULL AND NOT isnan(c.LapTime_seconds)) AS is_timed,
        EXISTS (SELECT 1 FROM best b WHERE b.series = k.series AND b.season = k.season AND b.round = k.round
            AND b.session = k.session AND b.Driver = k.Driver AND b.LapNumber = k.LapNumber) AS is_best
    FROM keys k
)
SELECT {STAGED_SESSION},
    count(*) FILTER (WHERE is_timed) AS timed_laps,
    count(*) FILTER (WHERE is_timed AND NOT is_traced) AS timed_laps_without_trace,
    count(*) FILTER (WHERE is_best AND NOT is_traced) AS best_laps_without_trace,
    count(*) FILTER (WHERE is_traced AND NOT is_lap) AS orphan_traces
FROM flags GROUP BY series, season, round, session
"""

_SEGMENT_TIMES = FASTEST_DRIVER_PER_SEGMENT_SQL.rsplit("SELECT", 1)[0]

VIRTUAL_BEST_LAP_SQL = f"""{_SEGMENT_TIMES.rstrip()},
fastest AS (SELECT * FROM ranked WHERE rk = 1),
vb AS (SELECT {S4}, count(*) AS segments,
    count(DISTINCT driver_code) AS distinct_leaders, sum(segment_seconds) AS virtual_best_seconds FROM fastest GROUP BY ALL),
pt AS (SELECT {STAGED_SESSION}, min(LapTime_seconds) AS pole_lap_time_seconds FROM cur
       WHERE LapTime_seconds IS NOT NULL AND NOT isnan(LapTime_seconds) GROUP BY series, season, round, session)
SELECT vb.series, vb.season, vb.round_number, vb.session_name, vb.virtual_best_seconds, vb.segments,
    vb.distinct_leaders, pt.pole_lap_time_seconds,
    pt.pole_lap_time_seconds - vb.virtual_best_seconds AS potential_gain_seconds
FROM vb LEFT JOIN pt ON vb.series = pt.series AND vb.season = pt.season AND vb.round_number = pt.round_number
    AND vb.session_name = pt.session_name
"""

_POLE_CODE = f"""
pole_code AS (
    SELECT {STAGED_SESSION}, Driver AS pole_driver_code FROM (
        SELECT *, row_number() OVER (PARTITION BY series, season, round, session
            ORDER BY LapTime_seconds, LapNumber, Driver) AS rk
        FROM cur WHERE LapTime_seconds IS NOT NULL AND NOT isnan(LapTime_seconds) AND (Deleted IS NULL OR Deleted = 0)
    ) WHERE rk = 1
)"""

CORNER_APEX_SPEEDS_SQL = f"""
WITH {GRID_CTE}, {_POLE_CODE},
pole_rows AS (
    SELECT g.* FROM grid g JOIN pole_code p ON g.series = p.series AND g.season = p.season
        AND g.round_number = p.round_number AND g.session_name = p.session_name AND g.driver_code = p.pole_driver_code
    WHERE g.speed_kph IS NOT NULL
),
local AS (
    SELECT *, min(speed_kph) OVER (PARTITION BY {S4} ORDER BY grid_index ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS lm
    FROM pole_rows
),
minima AS (
    SELECT {S4}, grid_index, nominal_distance_m, speed_kph FROM local WHERE speed_kph = lm
),
bounds AS (
    SELECT m.*, max(o.grid_index) FILTER (WHERE o.grid_index < m.grid_index AND o.speed_kph <= m.speed_kph) AS lower_before,
        min(o.grid_index) FILTER (WHERE o.grid_index > m.grid_index AND o.speed_kph < m.speed_kph) AS lower_after
    FROM minima m JOIN pole_rows o ON o.series = m.series AND o.season = m.season AND o.round_number = m.round_number
        AND o.session_name = m.session_name
    GROUP BY ALL
),
peaks AS (
    SELECT b.*,
        max(o.speed_kph) FILTER (WHERE o.grid_index < b.grid_index AND o.grid_index > coalesce(lower_before, -1)) AS before,
        max(o.speed_kph) FILTER (WHERE o.grid_index > b.grid_index AND o.grid_index < coalesce(lower_after, 1000000)) AS after
    FROM bounds b JOIN pole_rows o ON o.series = b.series AND o.season = b.season AND o.round_number = b.round_number
        AND o.session_name = b.session_name
    GROUP BY ALL
),
apex AS (
    SELECT {S4}, CAST(row_number() OVER (PARTITION BY {S4} ORDER BY grid_index) AS INTEGER) AS corner_number,
        grid_index AS apex_grid_index, nominal_distance_m AS apex_nominal_m
    FROM peaks WHERE before - speed_kph >= 15 AND after - speed_kph >= 15
),
per_driver AS (
    SELECT a.series, a.season, a.round_number, a.session_name, g.driver_code, a.corner_number, a.apex_grid_index,
        a.apex_nominal_m, min(g.speed_kph) AS apex_speed_kph
    FROM apex a JOIN grid g ON g.series = a.series AND g.season = a.season AND g.round_number = a.round_number
        AND g.session_name = a.session_name
        AND g.grid_index BETWEEN a.apex_grid_index - 10 AND a.apex_grid_index + 10
    GROUP BY ALL HAVING min(g.speed_kph) IS NOT NULL
),
with_pole AS (
    SELECT d.*, pp.apex_speed_kph AS pole_apex_speed_kph
    FROM per_driver d LEFT JOIN (
        SELECT d2.* FROM per_driver d2 JOIN pole_code p ON d2.series = p.series AND d2.season = p.season
            AND d2.round_number = p.round_number AND d2.session_name = p.session_name
            AND d2.driver_code = p.pole_driver_code
    ) pp ON pp.series = d.series AND pp.season = d.season AND pp.round_number = d.round_number
        AND pp.session_name = d.session_name AND pp.corner_number = d.corner_number
)
SELECT series, season, round_number, session_name, corner_number, apex_grid_index, apex_nominal_m, driver_code,
    apex_speed_kph, pole_apex_speed_kph, apex_speed_kph - pole_apex_speed_kph AS speed_delta_kph,
    CAST(row_number() OVER (PARTITION BY {S4}, corner_number ORDER BY apex_speed_kph DESC, driver_code) AS INTEGER)
        AS rank
FROM with_pole
"""

TEAMMATE_DELTA_SQL = f"""
WITH {GRID_CTE},
fig AS (
    SELECT {STAGED_SESSION}, Driver AS driver_code, min(upper(trim(Team))) AS team
    FROM cur WHERE trim(Team) <> '' GROUP BY series, season, round, session, Driver
),
pairs AS (
    SELECT a.*, a.driver_code AS driver_a, b.driver_code AS driver_b
    FROM fig a JOIN fig b USING ({S4}, team) WHERE a.driver_code < b.driver_code
),
j AS (
    SELECT p.*, a.grid_index, a.elapsed_seconds_at_grid AS ea, b.elapsed_seconds_at_grid AS eb
    FROM pairs p
    JOIN grid a ON a.series = p.series AND a.season = p.season AND a.round_number = p.round_number
        AND a.session_name = p.session_name AND a.driver_code = p.driver_a
    JOIN grid b ON b.series = p.series AND b.season = p.season AND b.round_number = p.round_number
        AND b.session_name = p.session_name AND b.driver_code = p.driver_b AND b.grid_index = a.grid_index
)
SELECT {S4}, team, driver_a, driver_b, count(*) AS common_points, arg_max(ea - eb, grid_index) AS finish_gap_seconds,
    count(*) FILTER (WHERE ea < eb) AS points_a_ahead
FROM j GROUP BY {S4}, team, driver_a, driver_b
"""
