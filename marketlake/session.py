"""Session settings and the shared work folder.

Jobs that write tables put them under a work folder.  On a cluster that folder
must be shared by every executor, so it is taken from the session's
``spark.checkpoint.dir`` (or ``marketlake.lake.dir`` when set).  Only a local
session that names neither, as in tests, gets a fresh local folder, registered
as its checkpoint folder; a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "marketlake.lake.dir"


def use_utc(spark: SparkSession) -> None:
    """All market times are UTC; pin the session zone so casts agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts."""
    for key in (LAKE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir (or marketlake.lake.dir) to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="marketlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, under the shared base."""
    return f"{checkpoint_base(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
