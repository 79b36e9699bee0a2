"""Writers: plain-text feed lines, JSON lines and the partitioned visit store.

A visit store is a folder of visits by entry date. Jobs add to it with
:func:`append_new_visits`, and replace all of it with :func:`replace_visits`,
which writes a new version under the store's ``_versions`` and leaves the old ones.
Readers take the newest version that is complete: Spark marks a folder with
``_SUCCESS`` as the last step of writing it, so the switch is one new file, and
a job that fails on the way changes nothing. One job may write to a store at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellkit.runtime import job_dir
from dwellkit.sources.tables import DERIVED_VISITS


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as plain text, one line per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new table and read it back, also if it is empty. With
    ``partition_by``, each value's rows are a table of their own in there."""
    df.write.partitionBy(*([partition_by] if partition_by else [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back, so
    that later steps do not compute it again, also when executors are lost."""
    return written(df, job_dir(df.sparkSession, name))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Numbers of the tables ``v<number>`` in a folder, and whether each is complete."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    return {int(n[1:]): _path_exists(spark, f"{folder}/{n}/_SUCCESS") for n in names if n[:1] == "v" and n[1:].isdecimal()}


def current_store(spark: SparkSession, store: str) -> str:
    """The folder that holds a store's visits now."""
    complete = [n for n, done in _versions(spark, f"{store}/_versions").items() if done]
    return f"{store}/_versions/v{max(complete):06}" if complete else store


class Snapshots:
    """A small table that every batch of a stream replaces by a new version.

    A batch that runs again after a failure starts from the version before it,
    so nothing counts twice. The last two versions are kept; older ones are removed, if
    this run wrote them.
    """

    def __init__(self, folder: str):
        self.folder, self.made = folder, []

    def newest(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The last complete version (of a batch before ``before``), or no rows."""
        done = [n for n, whole in _versions(spark, self.folder).items() if whole and (before is None or n < before)]
        return spark.read.schema(schema).parquet(f"{self.folder}/v{max(done):06}") if done else spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the version of a batch."""
        path = f"{self.folder}/v{batch_id:06}"
        rows.write.mode("overwrite").parquet(path)
        self.made = [*(p for p in self.made if p != path), path]
        while len(self.made) > 2:
            old = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(self.made.pop(0))
            old.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(old, True)


def store_exists(spark: SparkSession, store: str) -> bool:
    """Whether a job has written visits to ``store``."""
    return _path_exists(spark, store)


def _content(visits: DataFrame) -> tuple:
    """Number of rows and two sums over their hashes, to compare tables by."""
    columns = sorted(visits.columns)
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(visits.agg(F.count(F.lit(1)), *hashes).first())


def replace_visits(spark: SparkSession, visits: DataFrame, store: str) -> bool:
    """Make ``visits`` all that ``store`` holds, in one step, unless it holds just
    them already. Returns whether it changed. ``visits`` is read twice: pass a
    written table. Columns beyond those of a visit are stored too."""
    new = with_entry_date(visits)
    if store_exists(spark, store):
        old = spark.read.schema(new.schema).parquet(current_store(spark, store))
        if _content(old) == _content(new):
            return False
    version = max(_versions(spark, f"{store}/_versions"), default=0) + 1
    new.write.partitionBy("entry_date").parquet(f"{store}/_versions/v{version:06}")
    return True


def with_entry_date(visits: DataFrame) -> DataFrame:
    """Add the store's partition column, the UTC date of entry."""
    return visits.withColumn("entry_date", F.to_date("entered_at"))


def append_new_visits(spark: SparkSession, visits: DataFrame, store: str) -> None:
    """Append visits to the store, partitioned by entry date, skipping known ids.

    The key is a hash of zone, device and entry, so a visit computed twice
    (a re-run, a replayed message) is stored once. A stored visit with the
    same key has the same entry date, so only the partitions of the new
    visits' dates are read, and only their id column. The list of those
    dates (one per day, not per visit) is the only thing brought to the
    driver; pass ``visits`` from a written table so it is not recomputed.
    """
    new = with_entry_date(visits)
    if _path_exists(spark, store):
        dates = [r.entry_date for r in new.select("entry_date").distinct().collect()]
        known = (read_visit_store_with_dates(spark, store)
                 .where(F.col("entry_date").isin(dates)).select("entry_date", "visit_id"))
        new = new.join(known, ["entry_date", "visit_id"], "left_anti")
    new.write.mode("append").partitionBy("entry_date").parquet(current_store(spark, store))


def read_visit_store_with_dates(spark: SparkSession, store: str) -> DataFrame:
    """The visit store with its ``entry_date`` partition column (empty when none)."""
    schema = T.StructType(DERIVED_VISITS.fields + [T.StructField("entry_date", T.DateType())])
    return spark.read.schema(schema).parquet(current_store(spark, store))


def read_visit_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored visits, without the partition column (empty when none)."""
    return read_visit_store_with_dates(spark, store).select(*DERIVED_VISITS.fieldNames())
