"""DuckDB SQL stating what the streaming jobs end with after the whole stream, used to test them."""

from lapdelta.plans.laps_sql import STAGED_SESSION

SK = "series, season, round, session"
SAMPLE_COLUMNS = "series, season, round, session, Driver, LapNumber, Distance, Time_seconds, Speed, Throttle, Brake, nGear, RPM, DRS"

STREAM_LAND_TELEMETRY_SQL = f"""
SELECT {SAMPLE_COLUMNS}, min(ingested_at) AS ingested_at
FROM car_telemetry
GROUP BY {SAMPLE_COLUMNS}
"""

STREAM_SESSION_COMPLETENESS_SQL = f"""
WITH l AS (
    SELECT {SK}, count(*) AS lap_rows, count(DISTINCT (Driver, LapNumber)) AS laps, max(ingested_at) AS lt
    FROM lap_times GROUP BY {SK}
),
t AS (
    SELECT {SK}, count(*) AS sample_rows, count(DISTINCT (Driver, LapNumber)) AS traces, max(ingested_at) AS tt
    FROM car_telemetry GROUP BY {SK}
),
j AS (
    SELECT coalesce(l.series, t.series) AS series, coalesce(l.season, t.season) AS season,
        coalesce(l.round, t.round) AS round, coalesce(l.session, t.session) AS session,
        coalesce(l.lap_rows, 0) AS lap_rows, coalesce(t.sample_rows, 0) AS sample_rows,
        coalesce(l.laps, 0) AS laps, coalesce(t.traces, 0) AS traces, greatest(l.lt, t.tt) AS last_ingested_at
    FROM l FULL OUTER JOIN t ON l.series = t.series AND l.season = t.season AND l.round = t.round
        AND l.session = t.session
)
SELECT {STAGED_SESSION}, lap_rows, sample_rows, laps, traces, last_ingested_at FROM j
"""
