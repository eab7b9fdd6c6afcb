"""lapdelta: where along a lap each driver gains or loses time against the pole driver.

The package is a set of pure functions from Spark DataFrames to DataFrames:

* ``sources``   - declared-schema readers and session-partitioned writers,
* ``functions`` - column expressions shared by every job (keys, NaN handling, casts),
* ``operators`` - generic table operators (latest row per key, as-of matching,
                  grid resampling, run and hold-time measures, least squares),
* ``plans``     - the lap, telemetry, gap, quality and report jobs built from them,
* ``streaming`` - Structured Streaming landers and live views over the same jobs.

Every job is keyed by session ``(series, season, round, session)`` so any number of
sessions can be processed at once.
"""

__version__ = "0.1.0"
