"""Named jobs over a directory of tables.

Every job is ``job(spark, tables_dir) -> DataFrame``: it reads the tables it
needs with their declared schemas, runs operators from ``dwellkit.operators``
(or streams from ``dwellkit.streaming``), writes any side outputs under the
session's checkpoint folder, and returns its result. Where SQL can state the
result, a DuckDB statement ``<JOB>_SQL`` sits beside the job.

Modules: ``captures`` (raw sniffer records), ``feed`` (sensor lines),
``sightings`` (typed sightings: windows, sessions, visits, footfall),
``reports`` (zone reports and API requests), ``visits`` (stored-visit
analytics and quality), ``messages`` (visit messages), ``streams``
(streaming jobs run to the end of their input).
"""
