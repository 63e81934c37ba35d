"""stationlake: a Spark-native ingest and curation library for weather-station API data.

The library turns JSON API responses about weather stations, counties, forecast
offices and observations into a CSV landing zone and then into curated tables,
and answers the operational and analytical questions a data team asks of them.

Layout:

* ``functions``  – Column -> Column expressions (URL ids, nested-cell decoding, time parsing).
* ``sources``    – readers: Parquet tables, landed CSV folders, catalog tables, HTTP fetch.
* ``operators``  – DataFrame -> DataFrame building blocks (unwrap, project, dedupe, summarise, land, load).
* ``plans``      – end-to-end jobs taking ``(spark, data_dir)``; each returns a DataFrame.
* ``streaming``  – Structured Streaming loaders over landed files.

Nothing runs at import; callers pass the session, paths and parameters.
"""

__version__ = "0.1.0"
