"""larder: batch ETL and analytics over a recipe archive, on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (ISO-8601 durations, text, dates, feed payloads)
* ``sources``   - file sources and sinks, the archive's tables and schemas
* ``operators`` - reusable table steps (latest version per key, ordered steps, percentiles)
* ``plans``     - the jobs and reports built from them
* ``streaming`` - the change-feed stream jobs
"""

__version__ = "0.1.0"
