"""Declared schemas of the raw timing-feed tables and the column groups used as keys.

Raw tables are read with these schemas instead of inferring them, so that a
partition folder such as ``round=01`` keeps its text and a missing channel
arrives as a typed null.
"""

from pyspark.sql import types as T

# Session identity as the feed delivers it, and as the staged models name it.
SESSION_RAW = ["series", "season", "round", "session"]
SESSION = ["series", "season", "round_number", "session_name"]
SEASON = ["series", "season"]

# One raw lap delivery is identified by the session, the driver and the lap number.
LAP_KEY_RAW = SESSION_RAW + ["Driver", "LapNumber"]
DRIVER_KEY_RAW = SESSION_RAW + ["Driver"]
DRIVER_KEY = SESSION + ["driver_code"]

LAP_TIMES = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("Driver", T.StringType()),
        T.StructField("DriverNumber", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("LapNumber", T.DoubleType()),
        T.StructField("Stint", T.DoubleType()),
        T.StructField("Position", T.DoubleType()),
        T.StructField("LapTime_seconds", T.DoubleType()),
        T.StructField("Sector1Time_seconds", T.DoubleType()),
        T.StructField("Sector2Time_seconds", T.DoubleType()),
        T.StructField("Sector3Time_seconds", T.DoubleType()),
        T.StructField("LapStartTime_seconds", T.DoubleType()),
        T.StructField("LapStartDate", T.TimestampNTZType()),
        T.StructField("SpeedI1", T.DoubleType()),
        T.StructField("SpeedI2", T.DoubleType()),
        T.StructField("SpeedFL", T.DoubleType()),
        T.StructField("SpeedST", T.DoubleType()),
        T.StructField("Compound", T.StringType()),
        T.StructField("TyreLife", T.DoubleType()),
        T.StructField("FreshTyre", T.BooleanType()),
        T.StructField("IsPersonalBest", T.BooleanType()),
        T.StructField("IsAccurate", T.BooleanType()),
        T.StructField("Deleted", T.LongType()),
        T.StructField("DeletedReason", T.StringType()),
        T.StructField("TrackStatus", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The eight telemetry channels, in the fixed order landed tables keep.
TELEMETRY_CHANNELS = ["Distance", "Time_seconds", "Speed", "Throttle", "Brake", "nGear", "RPM", "DRS"]

CAR_TELEMETRY = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("Driver", T.StringType()),
        T.StructField("LapNumber", T.DoubleType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("Time_seconds", T.DoubleType()),
        T.StructField("Speed", T.DoubleType()),
        T.StructField("Throttle", T.DoubleType()),
        T.StructField("Brake", T.BooleanType()),
        T.StructField("nGear", T.LongType()),
        T.StructField("RPM", T.DoubleType()),
        T.StructField("DRS", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TIMING_SESSIONS = T.StructType(
    [
        T.StructField("session_key", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("circuit_id", T.LongType()),
        T.StructField("scheduled_start", T.TimestampNTZType()),
        T.StructField("scheduled_end", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

CIRCUITS = T.StructType(
    [
        T.StructField("circuit_id", T.LongType()),
        T.StructField("circuit_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("nominal_length_m", T.DoubleType()),
        T.StructField("turns", T.IntegerType()),
        T.StructField("drs_zones", T.IntegerType()),
        T.StructField("utc_offset_hours", T.IntegerType()),
        T.StructField("opened_year", T.IntegerType()),
    ]
)

CIRCUIT_CORNERS = T.StructType(
    [
        T.StructField("corner_key", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("circuit_id", T.LongType()),
        T.StructField("corner_number", T.IntegerType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {
    "lap_times": LAP_TIMES,
    "car_telemetry": CAR_TELEMETRY,
    "timing_sessions": TIMING_SESSIONS,
    "circuits": CIRCUITS,
    "circuit_corners": CIRCUIT_CORNERS,
}

LAP_COLUMNS = [f.name for f in LAP_TIMES.fields]
TELEMETRY_COLUMNS = [f.name for f in CAR_TELEMETRY.fields]
