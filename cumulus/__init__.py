"""cumulus: Spark-native analytics over geographic series of cumulative counters.

The package turns raw delivery feeds of running totals (cases per location and
day, recoveries and tests per national area) into validated daily series, and
derives weekly statistics, least-squares trend rankings, monthly k-means
clusters and dashboard exports from them.  Every step is a DataFrame
transformation, so Catalyst plans it and Spark distributes it.

Layout:

* ``functions``  column expressions (calendar labels, validation rules, least-squares sums)
* ``sources``    readers and writers (raw feeds, gazetteer, keyed result tables, text exports)
* ``operators``  reusable DataFrame -> DataFrame steps (cleaning, series windows, geocoding,
                 trends, rankings, statistics, k-means, reshaping, exports)
* ``plans``      end-to-end jobs taking ``(spark, source_dir)``; ``source_dir`` holds one
                 Parquet table per input (``case_reports.parquet``, ``national_reports.parquet``, ...)
* ``streaming``  Structured Streaming versions of the ingest and weekly jobs
"""

__version__ = "0.1.0"
