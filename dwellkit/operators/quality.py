"""Data-quality jobs for the stored tables: declared keys, not-null and
length rules, references between tables, dwell values, stored repeats and
zone names that collide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.text import fold_name
from dwellkit.functions.times import seconds_between, time_of_day_dwell

# Declared rules of the stored tables: (table, key, [(column, max length or None)]).
TABLE_RULES = (
    ("visits", "visit_id", (("mac", 45),)),
    ("zones", "zone_id", (("zone_name", 120),)),
    ("animals", "animal_id", (("breed", 120),)),
)

#: Rows that one task adds for a repeated key at a time.
_PART = 10_000


def table_violations(df: DataFrame, table: str, key: str, columns) -> DataFrame:
    """Rows breaking the key (NULL or repeated), not-null or length rules.

    The row-level rules are checked in one pass: each row yields an array
    of the rules it breaks, exploded into one row per violation. Repeated
    keys are found by an aggregation (map-side combined, so even a key
    carried by a large share of rows adds little shuffle); every row
    carrying such a key gives the same violation row, so each repeated key
    is expanded to its count instead of being joined back, in parts that
    spread over tasks.
    """
    def rule(cond, name, column):
        return F.when(cond, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name")))

    checks = [rule(F.col(key).isNull(), "key_null", key)]
    for column, max_len in columns:
        checks.append(rule(F.col(column).isNull(), "not_null", column))
        if max_len is not None:
            checks.append(rule(F.char_length(column) > max_len, "too_long", column))
    broken = df.select(F.col(key).cast("bigint").alias("key_value"),
                       F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("_v"))
    row_rules = broken.select(F.lit(table).alias("table_name"), "_v.rule", "_v.column_name", "key_value")
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    parts = repeated.select(
        F.col(key).cast("bigint").alias("key_value"), "count",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_PART))).alias("_from"),
    ).repartition("key_value", "_from")
    here = F.least(F.lit(_PART), F.col("count") - F.col("_from"))
    repeats = parts.select(
        F.lit(table).alias("table_name"), F.lit("key_repeated").alias("rule"), F.lit(key).alias("column_name"),
        "key_value", F.explode(F.sequence(F.lit(1), here)).alias("_i"),
    ).drop("_i")
    return row_rules.unionByName(repeats)


def constraint_violations(visits: DataFrame, zones: DataFrame, animals: DataFrame) -> DataFrame:
    """Declared-rule violations of the visits, zones and animals tables, one row per row and rule."""
    tables = {"visits": visits, "zones": zones, "animals": animals}
    parts = [table_violations(tables[t], t, key, cols) for t, key, cols in TABLE_RULES]
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(visits: DataFrame, zones: DataFrame, animals: DataFrame) -> DataFrame:
    """Non-NULL references to a missing zone or animal (anti-joins)."""
    bad_visits = visits.where(F.col("zone_id").isNotNull()).join(zones.select("zone_id"), "zone_id", "left_anti")
    bad_zones = zones.where(F.col("animal_id").isNotNull()).join(animals.select("animal_id"), "animal_id", "left_anti")
    return bad_visits.select(
        F.lit("visits").alias("table_name"), F.col("visit_id").cast("bigint").alias("key_value"),
        F.lit("zone_id").alias("fk_column"), F.col("zone_id").cast("bigint").alias("fk_value"),
    ).unionByName(bad_zones.select(
        F.lit("zones").alias("table_name"), F.col("zone_id").cast("bigint").alias("key_value"),
        F.lit("animal_id").alias("fk_column"), F.col("animal_id").cast("bigint").alias("fk_value"),
    ))


def dwell_audit(visits: DataFrame) -> DataFrame:
    """Stored dwell against the true elapsed time, with the legacy error named."""
    rows = visits.where(F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull())
    true_dwell = seconds_between(F.col("entered_at"), F.col("exited_at"))
    status = (
        F.when(F.col("dwell_s").isNull(), "missing")
        .when(F.col("dwell_s") == true_dwell, "ok")
        .when(F.col("dwell_s") == time_of_day_dwell(F.col("entered_at"), F.col("exited_at")), "time_of_day")
        .otherwise("other")
    )
    return rows.select("visit_id", "dwell_s", true_dwell.alias("true_dwell_s"), status.alias("status"))


def dedupe_stored_visits(visits: DataFrame) -> DataFrame:
    """One row per visit stored several times, keeping the smallest key.

    An aggregation with NULL-equal grouping; no group is ever collected.
    """
    keys = ["zone_id", "mac", "entered_at", "exited_at", "dwell_s"]
    return visits.groupBy(*keys).agg(F.min("visit_id").alias("visit_id"), F.count(F.lit(1)).alias("copies")).select(
        "visit_id", *keys, "copies"
    )


def ambiguous_zone_names(zones: DataFrame) -> DataFrame:
    """Zones whose names are equal after NFC, outer trimming and case folding."""
    folded = zones.select("zone_id", "zone_name", fold_name(F.col("zone_name")).alias("_k"))
    groups = folded.groupBy("_k").agg(F.min("zone_id").alias("group_id"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2
    )
    return folded.join(groups, "_k").select("group_id", "zone_id", "zone_name")
