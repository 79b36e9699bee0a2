"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in this package are UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or a directory already set with
    ``setCheckpointDir``). Only a local-mode session without either gets a
    fresh temporary folder, since a machine-local folder is meaningless on a
    cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="dwellkit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str | None = None, fresh: bool = True) -> str:
    """A folder for one job's output under the checkpoint root.

    With ``fresh`` every call gets its own run folder, so streaming
    checkpoints and sinks never mix runs. Without it the folder is stable per
    job and input directory, which is what a store that must not take the
    same visit twice needs.
    """
    parts = [checkpoint_root(spark), "dwellkit", job]
    if tables_dir is not None:
        parts.append(_slug(tables_dir))
    if fresh:
        parts.append(uuid.uuid4().hex[:12])
    return "/".join(parts)


def _slug(path: str) -> str:
    """Readable and unique folder name for an input directory: its base name
    plus a short hash of the whole path, so equally named inputs never share
    a store."""
    norm = path.rstrip("/") if "://" in path else os.path.abspath(path)
    base = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(norm) or "root")
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
