"""DuckDB SQL stating what the fact reports and gating checks return, used to test them."""

from lapdelta.plans.gaps_sql import DELTA_CTE, FACT_CTE, FINAL_DELTA_CTE, LAP_FIGURES_CTE
from lapdelta.plans.laps_sql import nn as _nn
from lapdelta.plans.telemetry_sql import SAMPLES_CTE

DRIVER_SUMMARY_SQL = f"""
WITH {FACT_CTE},
poles AS (
    SELECT series, season, round_number, session_name, min(driver_code) AS pole_sitter_code
    FROM fact WHERE is_pole_sitter GROUP BY ALL
)
SELECT f.series, f.season, f.round_number, f.session_name, f.driver_code, min(f.team) AS team,
    min(f.lap_time_seconds) AS lap_time_seconds, min(f.total_gap_seconds) AS total_gap_seconds,
    min(p.pole_sitter_code) AS pole_sitter_code, count(*) AS segments
FROM fact f LEFT JOIN poles p ON f.series = p.series AND f.season = p.season
    AND f.round_number = p.round_number AND f.session_name = p.session_name
GROUP BY f.series, f.season, f.round_number, f.session_name, f.driver_code
"""

EXTREME_SEGMENTS_SQL = f"""
WITH {FACT_CTE},
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY series, season, round_number, session_name, driver_code
            ORDER BY delta_change_seconds DESC, segment_start_m) AS down,
        row_number() OVER (PARTITION BY series, season, round_number, session_name, driver_code
            ORDER BY delta_change_seconds ASC, segment_start_m) AS up,
        max(abs(delta_change_seconds)) OVER (PARTITION BY series, season, round_number, session_name, driver_code)
            AS max_abs_change_seconds
    FROM fact
),
k AS (
    SELECT *, 'largest_1' AS kind FROM r WHERE down = 1
    UNION ALL SELECT *, 'largest_2' FROM r WHERE down = 2
    UNION ALL SELECT *, 'smallest' FROM r WHERE up = 1
)
SELECT series, season, round_number, session_name, driver_code, kind, segment_start_m, delta_change_seconds,
    min_speed_kph, max_abs_change_seconds
FROM k
"""

SEGMENT_GAIN_LOSS_SQL = f"""
WITH {FACT_CTE}
SELECT series, season, round_number, session_name, driver_code, segment_start_m, delta_change_seconds,
    CASE WHEN delta_change_seconds > 0 THEN 'loss' ELSE 'gain' END AS label
FROM fact
"""

CHECK_FINAL_DELTA_SQL = f"""
WITH {DELTA_CTE}, {FINAL_DELTA_CTE}, {LAP_FIGURES_CTE}
SELECT f.series, f.season, f.round_number, f.session_name, f.driver_code, f.interpolated_gap_seconds,
    b.lap_time_seconds - p.pole_lap_time_seconds AS official_gap_seconds,
    f.interpolated_gap_seconds - (b.lap_time_seconds - p.pole_lap_time_seconds) AS difference_seconds
FROM final f
JOIN best_time b ON f.series = b.series AND f.season = b.season AND f.round_number = b.round_number
    AND f.session_name = b.session_name AND f.driver_code = b.driver_code
JOIN pole_time p ON f.series = p.series AND f.season = p.season AND f.round_number = p.round_number
    AND f.session_name = p.session_name
WHERE abs(f.interpolated_gap_seconds - (b.lap_time_seconds - p.pole_lap_time_seconds)) > 0.01
"""

CHECK_RELATIONSHIP_SQL = f"""
WITH {FACT_CTE},
dim AS (
    SELECT DISTINCT series, season, CAST(round AS INTEGER) AS round_number, session AS session_name,
        Driver AS driver_code
    FROM cur
)
SELECT f.gap_id, f.series, f.season, f.round_number, f.session_name, f.driver_code
FROM fact f
WHERE f.driver_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim d WHERE d.series = f.series AND d.season = f.season AND d.round_number = f.round_number
        AND d.session_name = f.session_name AND d.driver_code = f.driver_code)
"""

# Built tables as CTEs on top of the fact chain: staged laps, staged telemetry, dimension.
BUILT_CTE = f"""
{FACT_CTE}, {SAMPLES_CTE},
sl AS (
    SELECT series || '-' || CAST(season AS VARCHAR) || '-' || round || '-' || session || '-' || Driver
            || '-' || CAST(CAST({_nn('LapNumber')} AS INTEGER) AS VARCHAR) AS lap_id,
        series, season, CAST(round AS INTEGER) AS round_number, session AS session_name,
        Driver AS driver_code, CAST({_nn('LapNumber')} AS INTEGER) AS lap_number
    FROM cur
),
st AS (
    SELECT series || '-' || CAST(season AS VARCHAR) || '-' || round || '-' || session || '-' || Driver
            || '-' || CAST(CAST(LapNumber AS INTEGER) AS VARCHAR) || '-' || CAST(sample_index AS VARCHAR)
            AS telemetry_sample_id,
        series, season, CAST(round AS INTEGER) AS round_number, session AS session_name, Driver AS driver_code,
        {_nn('Distance')} AS distance_m, {_nn('Time_seconds')} AS elapsed_seconds
    FROM numbered
),
dim AS (
    SELECT DISTINCT series, season, CAST(round AS INTEGER) AS round_number, session AS session_name,
        Driver AS driver_code, DriverNumber AS driver_number, Team AS team
    FROM cur
)"""


def _nulls(table: str, source: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, series, season, round_number, session_name, "
        f"count(*) AS failing_rows FROM {source} WHERE {c} IS NULL "
        "GROUP BY series, season, round_number, session_name"
        for c in cols
    ]
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = f"""
WITH {BUILT_CTE}
{_nulls('stage_laps', 'sl', ['lap_id', 'driver_code', 'lap_number', 'season'])}
UNION ALL {_nulls('stage_telemetry', 'st', ['telemetry_sample_id', 'driver_code', 'distance_m', 'elapsed_seconds'])}
UNION ALL {_nulls('resample_to_grid', 'grid', ['driver_code', 'grid_index', 'grid_relative_position', 'elapsed_seconds_at_grid'])}
UNION ALL {_nulls('delta_to_pole', 'delta', ['driver_code', 'grid_index', 'delta_to_pole_seconds'])}
UNION ALL {_nulls('driver_dimension', 'dim', ['driver_code', 'team'])}
UNION ALL {_nulls('segment_gap_fact', 'fact', ['gap_id', 'driver_code', 'segment_start_m', 'delta_change_seconds', 'cumulative_delta_seconds', 'team'])}
"""


def _repeats(table: str, source: str, key: str, parts: list[str]) -> str:
    present = " AND ".join(f"{p} IS NOT NULL" for p in parts)
    return (
        f"SELECT '{table}' AS table_name, series, season, round_number, session_name, {key} AS key_value, "
        f"count(*) AS occurrences FROM {source} WHERE {present} "
        f"GROUP BY {key}, series, season, round_number, session_name HAVING count(*) > 1"
    )


_SK = ["series", "season", "round_number", "session_name"]
_SK_TEXT = "series || '-' || CAST(season AS VARCHAR) || '-' || CAST(round_number AS VARCHAR) || '-' || session_name"

CHECK_UNIQUE_SQL = f"""
WITH {BUILT_CTE}
{_repeats('stage_laps', 'sl', 'lap_id', ['lap_id'])}
UNION ALL {_repeats('stage_telemetry', 'st', 'telemetry_sample_id', ['telemetry_sample_id'])}
UNION ALL {_repeats('resample_to_grid', 'grid', _SK_TEXT + " || '-' || driver_code || '-' || CAST(grid_index AS VARCHAR)", _SK + ['driver_code', 'grid_index'])}
UNION ALL {_repeats('delta_to_pole', 'delta', _SK_TEXT + " || '-' || driver_code || '-' || CAST(grid_index AS VARCHAR)", _SK + ['driver_code', 'grid_index'])}
UNION ALL {_repeats('driver_dimension', 'dim', _SK_TEXT + " || '-' || driver_code", _SK + ['driver_code'])}
UNION ALL {_repeats('segment_gap_fact', 'fact', 'gap_id', ['gap_id'])}
"""

_FINISH_ROWS = """
SELECT f.series, f.season, f.round_number, f.session_name
FROM final f
JOIN best_time b ON f.series = b.series AND f.season = b.season AND f.round_number = b.round_number
    AND f.session_name = b.session_name AND f.driver_code = b.driver_code
JOIN pole_time p ON f.series = p.series AND f.season = p.season AND f.round_number = p.round_number
    AND f.session_name = p.session_name
WHERE abs(f.interpolated_gap_seconds - (b.lap_time_seconds - p.pole_lap_time_seconds)) > 0.01"""

_SECTOR_ROWS = f"""
SELECT series, season, CAST(round AS INTEGER) AS round_number, session AS session_name
FROM cur
WHERE {_nn('LapTime_seconds')} IS NOT NULL AND {_nn('Sector1Time_seconds')} IS NOT NULL
    AND {_nn('Sector2Time_seconds')} IS NOT NULL AND {_nn('Sector3Time_seconds')} IS NOT NULL
    AND abs(Sector1Time_seconds + Sector2Time_seconds + Sector3Time_seconds - LapTime_seconds) > 0.05"""

_ORPHAN_ROWS = """
SELECT f.series, f.season, f.round_number, f.session_name
FROM fact f
WHERE f.driver_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim d WHERE d.series = f.series AND d.season = f.season AND d.round_number = f.round_number
        AND d.session_name = f.session_name AND d.driver_code = f.driver_code)"""

QUALITY_REPORT_CTE = f"""
{BUILT_CTE}, {FINAL_DELTA_CTE},
nn_rows AS (
{_nulls('stage_laps', 'sl', ['lap_id', 'driver_code', 'lap_number', 'season'])}
UNION ALL {_nulls('stage_telemetry', 'st', ['telemetry_sample_id', 'driver_code', 'distance_m', 'elapsed_seconds'])}
UNION ALL {_nulls('resample_to_grid', 'grid', ['driver_code', 'grid_index', 'grid_relative_position', 'elapsed_seconds_at_grid'])}
UNION ALL {_nulls('delta_to_pole', 'delta', ['driver_code', 'grid_index', 'delta_to_pole_seconds'])}
UNION ALL {_nulls('driver_dimension', 'dim', ['driver_code', 'team'])}
UNION ALL {_nulls('segment_gap_fact', 'fact', ['gap_id', 'driver_code', 'segment_start_m', 'delta_change_seconds', 'cumulative_delta_seconds', 'team'])}
),
uq_rows AS (
{_repeats('stage_laps', 'sl', 'lap_id', ['lap_id'])}
UNION ALL {_repeats('stage_telemetry', 'st', 'telemetry_sample_id', ['telemetry_sample_id'])}
UNION ALL {_repeats('resample_to_grid', 'grid', _SK_TEXT + " || '-' || driver_code || '-' || CAST(grid_index AS VARCHAR)", _SK + ['driver_code', 'grid_index'])}
UNION ALL {_repeats('delta_to_pole', 'delta', _SK_TEXT + " || '-' || driver_code || '-' || CAST(grid_index AS VARCHAR)", _SK + ['driver_code', 'grid_index'])}
UNION ALL {_repeats('driver_dimension', 'dim', _SK_TEXT + " || '-' || driver_code", _SK + ['driver_code'])}
UNION ALL {_repeats('segment_gap_fact', 'fact', 'gap_id', ['gap_id'])}
),
counts AS (
    SELECT 'check_not_null' AS check_name, series, season, round_number, session_name, sum(failing_rows) AS n
    FROM nn_rows GROUP BY ALL
    UNION ALL SELECT 'check_unique', series, season, round_number, session_name, count(*) FROM uq_rows GROUP BY ALL
    UNION ALL SELECT 'check_relationship', series, season, round_number, session_name, count(*)
    FROM ({_ORPHAN_ROWS}) GROUP BY ALL
    UNION ALL SELECT 'check_sector_sum', series, season, round_number, session_name, count(*)
    FROM ({_SECTOR_ROWS}) GROUP BY ALL
    UNION ALL SELECT 'check_final_delta', series, season, round_number, session_name, count(*)
    FROM ({_FINISH_ROWS}) GROUP BY ALL
),
sessions AS (
    SELECT DISTINCT series, season, CAST(round AS INTEGER) AS round_number, session AS session_name FROM lap_times
),
checks AS (
    SELECT * FROM (VALUES ('check_not_null'), ('check_unique'), ('check_relationship'), ('check_sector_sum'),
        ('check_final_delta')) t(check_name)
)"""

QUALITY_REPORT_SELECT = """
SELECT ch.check_name, s.series, s.season, s.round_number, s.session_name,
    CAST(coalesce(c.n, 0) AS BIGINT) AS failures, coalesce(c.n, 0) = 0 AS passed
FROM sessions s CROSS JOIN checks ch
LEFT JOIN counts c ON c.check_name = ch.check_name AND c.series = s.series AND c.season = s.season
    AND c.round_number = s.round_number AND c.session_name = s.session_name
"""

DRIVER_GAP_REPORT_SQL = f"""
WITH {FACT_CTE},
top AS (SELECT driver_code FROM fact GROUP BY driver_code ORDER BY count(*) DESC, driver_code LIMIT 1)
SELECT series, season, round_number, session_name, driver_code, segment_start_m, delta_change_seconds,
    cumulative_delta_seconds, min_speed_kph
FROM fact WHERE driver_code = (SELECT driver_code FROM top)
"""

QUALITY_REPORT_SQL = f"WITH {QUALITY_REPORT_CTE} {QUALITY_REPORT_SELECT}"

BUILD_GAP_MARTS_SQL = f"""
WITH {QUALITY_REPORT_CTE},
report AS ({QUALITY_REPORT_SELECT}),
outcome AS (
    SELECT series, season, round_number, session_name, count(*) FILTER (WHERE NOT passed) AS failed_checks
    FROM report GROUP BY ALL
),
fact_rows AS (SELECT series, season, round_number, session_name, count(*) AS n FROM fact GROUP BY ALL),
dim_rows AS (SELECT series, season, round_number, session_name, count(*) AS n FROM dim GROUP BY ALL)
SELECT s.series, s.season, s.round_number, s.session_name, coalesce(f.n, 0) AS fact_rows,
    coalesce(d.n, 0) AS dimension_rows, v.failed_checks, v.failed_checks = 0 AS published
FROM sessions s
LEFT JOIN fact_rows f ON f.series = s.series AND f.season = s.season AND f.round_number = s.round_number
    AND f.session_name = s.session_name
LEFT JOIN dim_rows d ON d.series = s.series AND d.season = s.season AND d.round_number = s.round_number
    AND d.session_name = s.session_name
JOIN outcome v ON v.series = s.series AND v.season = s.season AND v.round_number = s.round_number
    AND v.session_name = s.session_name
"""

EXPORT_GAP_CSV_SQL = f"""
WITH {FACT_CTE}
SELECT series, season, round_number, session_name, driver_code,
    CAST(segment_start_m AS VARCHAR) AS segment_start_m, CAST(segment_end_m AS VARCHAR) AS segment_end_m,
    printf('%.4f', delta_change_seconds) AS delta_change_seconds,
    printf('%.4f', cumulative_delta_seconds) AS cumulative_delta_seconds,
    CASE WHEN min_speed_kph IS NULL THEN '' ELSE printf('%.1f', min_speed_kph) END AS min_speed_kph
FROM fact
"""
