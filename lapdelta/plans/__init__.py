"""Jobs over the raw timing tables: laps, telemetry, gaps, quality checks and reports.

Each module has DataFrame-level building blocks and, for every published table or
report, a job function ``name(spark, root)`` that reads the raw tables under
``root`` and returns the result as a DataFrame.
"""
