"""applogkit: mobile-app log analytics on Spark DataFrames, Spark SQL and Structured Streaming.

The package turns raw JSON logs from a message bus (startup, page-visit and error
logs sharing one topic, with no type tag) into validated typed tables, per-city
activity counters, time-partitioned raw archives and calendar reports.

Layout:

* ``functions`` - column expressions: local-time arithmetic, strict JSON decoding,
  text cleaning, SQL period functions.
* ``sources`` - readers and writers: warehouse tables, stream sources, the raw
  archive and the per-batch counter store.
* ``operators`` - ``DataFrame -> DataFrame`` jobs shared by batch and streaming.
* ``streaming`` - Structured Streaming jobs (city counter, archiver, hourly counts).
* ``plans`` - named reports: each takes ``(spark, base_dir)``, reads the tables
  under ``base_dir`` and returns a DataFrame.
"""

__version__ = "0.1.0"
