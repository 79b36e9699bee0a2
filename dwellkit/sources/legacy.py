"""Load the relational store the reporting API kept, into this package's tables.

The deployed system stored zones, animals and visits in three SQL tables
with Portuguese names. These helpers read them (over JDBC, split into
parallel range reads on the integer key) and rename and cast their columns
to the ``zones``, ``animals`` and ``visits`` schemas, so existing history
can be loaded once and every job here runs on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.sources.tables import ANIMALS, VISITS, ZONES

# Table names of the legacy store and, per table, legacy column -> our column.
LEGACY_TABLES = {"zones": "recinto", "animals": "animal", "visits": "dados"}
LEGACY_COLUMNS = {
    "zones": {"Id": "zone_id", "Nome": "zone_name", "AnimalId": "animal_id"},
    "animals": {"Id": "animal_id", "Raca": "breed"},
    "visits": {"Id": "visit_id", "RecintoId": "zone_id", "Mac": "mac", "MomentoEntrada": "entered_at",
               "MomentoSaida": "exited_at", "Permanencia": "dwell_s"},
}
_SCHEMAS = {"zones": ZONES, "animals": ANIMALS, "visits": VISITS}


def from_legacy(name: str, legacy: DataFrame) -> DataFrame:
    """Rename and cast one legacy table (``zones``, ``animals`` or ``visits``)."""
    mapping = LEGACY_COLUMNS[name]
    schema = _SCHEMAS[name]
    by_target = {target: source for source, target in mapping.items()}
    return legacy.select(*[F.col(by_target[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_legacy_table(spark: SparkSession, name: str, url: str, properties: dict[str, str],
                      num_partitions: int = 1) -> DataFrame:
    """Read one legacy table over JDBC, in ``num_partitions`` range reads on ``Id``.

    The key bounds come from one small ``min``/``max`` query, so large
    tables are read by many tasks in parallel instead of one connection.
    Datetimes are read in the session time zone, which the jobs pin to UTC.
    """
    table = LEGACY_TABLES[name]
    reader = spark.read.option("fetchsize", "10000")
    if num_partitions > 1:
        bounds = spark.read.jdbc(url, f"(SELECT MIN(Id) AS lo, MAX(Id) AS hi FROM {table}) b",
                                 properties=properties).first()
        if bounds is not None and bounds.lo is not None:
            legacy = reader.jdbc(url, table, column="Id", lowerBound=int(bounds.lo),
                                 upperBound=int(bounds.hi) + 1, numPartitions=num_partitions,
                                 properties=properties)
            return from_legacy(name, legacy)
    return from_legacy(name, reader.jdbc(url, table, properties=properties))


def export_tables(tables: dict[str, DataFrame], tables_dir: str) -> None:
    """Write mapped tables as ``<name>.parquet`` under ``tables_dir``, the
    layout every job here reads. Existing tables are never replaced: the
    write fails if one is already there."""
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
