"""DuckDB SQL stating what the lap jobs return, used to test them.

Each constant is a complete query over views named after the raw tables
(``lap_times``, ``car_telemetry``, ``timing_sessions``, ``circuits``).
"""

# Current laps: per lap key the newest deliveries; exact repeats once; keys whose
# newest deliveries differ are dropped. Shared as a CTE prefix by the other queries.
CURRENT_LAPS_CTE = """
lap_newest AS (
    SELECT *, max(ingested_at) OVER (
        PARTITION BY series, season, round, session, Driver, LapNumber) AS newest_at
    FROM lap_times
),
lap_latest AS (
    SELECT DISTINCT * EXCLUDE (newest_at) FROM lap_newest WHERE ingested_at = newest_at
),
lap_counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY series, season, round, session, Driver, LapNumber) AS versions
    FROM lap_latest
),
cur AS (
    SELECT * EXCLUDE (versions) FROM lap_counted WHERE versions = 1
)"""

TIMED = "(LapTime_seconds IS NOT NULL AND NOT isnan(LapTime_seconds))"
LEGAL = f"({TIMED} AND (Deleted IS NULL OR Deleted = 0))"
STAGED_SESSION = "series, season, CAST(round AS INTEGER) AS round_number, session AS session_name"


def nn(col: str) -> str:
    """SQL: NaN as null."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


CURRENT_LAPS_SQL = f"WITH {CURRENT_LAPS_CTE} SELECT * FROM cur"

STAGE_LAPS_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT
    series || '-' || CAST(season AS VARCHAR) || '-' || round || '-' || session || '-' || Driver
        || '-' || CAST(CAST({nn('LapNumber')} AS INTEGER) AS VARCHAR) AS lap_id,
    {STAGED_SESSION},
    Driver AS driver_code, DriverNumber AS driver_number, Team AS team,
    CAST({nn('LapNumber')} AS INTEGER) AS lap_number,
    CAST({nn('Stint')} AS INTEGER) AS stint,
    CAST({nn('Position')} AS INTEGER) AS position,
    {nn('LapTime_seconds')} AS lap_time_seconds,
    {nn('Sector1Time_seconds')} AS sector1_seconds,
    {nn('Sector2Time_seconds')} AS sector2_seconds,
    {nn('Sector3Time_seconds')} AS sector3_seconds,
    {nn('LapStartTime_seconds')} AS lap_start_time_seconds,
    LapStartDate AS lap_start_date,
    {nn('SpeedI1')} AS speed_i1_kph, {nn('SpeedI2')} AS speed_i2_kph,
    {nn('SpeedFL')} AS speed_fl_kph, {nn('SpeedST')} AS speed_st_kph,
    Compound AS compound,
    CAST({nn('TyreLife')} AS INTEGER) AS tyre_life_laps,
    FreshTyre AS is_fresh_tyre, IsPersonalBest AS is_personal_best, IsAccurate AS is_accurate,
    coalesce(Deleted <> 0, false) AS is_deleted,
    DeletedReason AS deleted_reason, TrackStatus AS track_status
FROM cur
"""

ELIGIBLE_LAPS_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number,
    {TIMED} AS is_timed,
    {LEGAL} AS is_legal,
    ({TIMED} AND Sector1Time_seconds IS NOT NULL AND NOT isnan(Sector1Time_seconds)
        AND Sector2Time_seconds IS NOT NULL AND NOT isnan(Sector2Time_seconds)
        AND Sector3Time_seconds IS NOT NULL AND NOT isnan(Sector3Time_seconds)) AS is_complete
FROM cur
"""

# Best lap per driver and session: least timed lap time, deleted included; lower lap wins ties.
BEST_LAP_CTE = f"""
best AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series, season, round, session, Driver
            ORDER BY LapTime_seconds, LapNumber) AS rk
        FROM cur WHERE {TIMED}
    ) WHERE rk = 1
)"""

FASTEST_LAP_SQL = f"WITH {CURRENT_LAPS_CTE}, {BEST_LAP_CTE} SELECT * FROM best"

BEST_LAP_TIME_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code, min(LapTime_seconds) AS lap_time_seconds
FROM cur WHERE {TIMED}
GROUP BY series, season, round, session, Driver
"""

POLE_TIME_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, min(LapTime_seconds) AS pole_lap_time_seconds
FROM cur WHERE {TIMED}
GROUP BY series, season, round, session
"""

POLE_DRIVER_CTE = f"""
pole AS (
    SELECT {STAGED_SESSION}, Driver AS driver_code, CAST(LapNumber AS INTEGER) AS lap_number,
        LapTime_seconds AS lap_time_seconds
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series, season, round, session
            ORDER BY LapTime_seconds, LapNumber, Driver) AS rk
        FROM cur WHERE {LEGAL}
    ) WHERE rk = 1
)"""

POLE_DRIVER_SQL = f"WITH {CURRENT_LAPS_CTE}, {POLE_DRIVER_CTE} SELECT * FROM pole"

DRIVER_DIMENSION_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT DISTINCT {STAGED_SESSION}, Driver AS driver_code, DriverNumber AS driver_number, Team AS team
FROM cur
"""

DRIVERS_WITHOUT_TIMED_LAP_SQL = f"""
WITH {CURRENT_LAPS_CTE}
SELECT {STAGED_SESSION}, Driver AS driver_code
FROM cur
GROUP BY series, season, round, session, Driver
HAVING count(*) FILTER (WHERE {TIMED}) = 0
"""

EXCLUDED_DRIVERS_LIST_SQL = f"""
WITH {CURRENT_LAPS_CTE},
excluded AS (
    SELECT series, season, round, session, Driver
    FROM cur GROUP BY ALL HAVING count(*) FILTER (WHERE {TIMED}) = 0
),
sessions AS (SELECT DISTINCT series, season, round, session FROM lap_times)
SELECT s.series, s.season, CAST(s.round AS INTEGER) AS round_number, s.session AS session_name,
    coalesce(string_agg(e.Driver, ', ' ORDER BY e.Driver), '') AS excluded_drivers,
    count(e.Driver) AS excluded_count
FROM sessions s LEFT JOIN excluded e
    ON s.series = e.series AND s.season = e.season AND s.round = e.round AND s.session = e.session
GROUP BY s.series, s.season, s.round, s.session
"""


def _current_laps_cte(source: str, prefix: str) -> str:
    """The current-laps CTE chain over ``source``, with CTE names prefixed by ``prefix``."""
    return (
        CURRENT_LAPS_CTE.replace("FROM lap_times", f"FROM {source}")
        .replace("lap_newest", f"{prefix}_newest")
        .replace("lap_latest", f"{prefix}_latest")
        .replace("lap_counted", f"{prefix}_counted")
        .replace("cur AS", f"{prefix}_cur AS")
    )


_LAP_COLS = [
    "series", "season", "round", "session", "Driver", "DriverNumber", "Team", "LapNumber", "Stint", "Position",
    "LapTime_seconds", "Sector1Time_seconds", "Sector2Time_seconds", "Sector3Time_seconds",
    "LapStartTime_seconds", "LapStartDate", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "Compound", "TyreLife",
    "FreshTyre", "IsPersonalBest", "IsAccurate", "Deleted", "DeletedReason", "TrackStatus", "ingested_at",
]

# Landed table before the cut-off (halfway between first and last delivery), the result
# over all deliveries, and what changed for each key of the result.
MERGE_LAP_CORRECTIONS_SQL = f"""
WITH cut AS (SELECT min(ingested_at) + (max(ingested_at) - min(ingested_at)) / 2 AS c FROM lap_times),
early AS (SELECT * FROM lap_times WHERE ingested_at <= (SELECT c FROM cut)),
{_current_laps_cte('early', 'before')},
{_current_laps_cte('lap_times', 'after')}
SELECT a.*,
    CASE WHEN b.Driver IS NULL THEN 'inserted'
         WHEN ({', '.join('a.' + c for c in _LAP_COLS)}) IS NOT DISTINCT FROM ({', '.join('b.' + c for c in _LAP_COLS)})
             THEN 'unchanged'
         ELSE 'updated' END AS change_kind
FROM after_cur a LEFT JOIN before_cur b ON a.series = b.series AND a.season = b.season AND a.round = b.round
    AND a.session = b.session AND a.Driver = b.Driver AND a.LapNumber = b.LapNumber
"""
