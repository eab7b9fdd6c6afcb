"""Raw-table rows built in tests; every value here is made up for the test."""

from datetime import datetime

from lapdelta.schemas import CAR_TELEMETRY, LAP_TIMES

SESSION = {"series": "Test Cup", "season": 2025, "round": "01", "session": "Q"}
LANDED = datetime(2025, 3, 15, 12, 0, 0)


def lap_rows(spark, laps):
    """Lap rows from dicts; unspecified columns are null, the session defaults to SESSION."""
    names = LAP_TIMES.fieldNames()
    rows = []
    for lap in laps:
        row = {**SESSION, "DriverNumber": "0", "ingested_at": LANDED, **lap}
        rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, LAP_TIMES)


def sample_rows(spark, samples):
    names = CAR_TELEMETRY.fieldNames()
    rows = []
    for s in samples:
        row = {**SESSION, "ingested_at": LANDED, **s}
        rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, CAR_TELEMETRY)
