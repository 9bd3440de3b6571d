"""Where jobs keep data they write: the cluster's shared checkpoint folder.

Jobs that publish a collection, cut a long lineage or run a streaming query need a folder that
every executor can reach. That folder is the one the session names in ``spark.checkpoint.dir``.
Only when the setting is absent and the session runs in local mode does this module make a
fresh folder and record it on the session, so a laptop run works without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import tablescout

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset value is replaced by a new private folder; on a cluster an unset
    value is an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescout-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so that all later uses, and tasks
    that run again after an executor is lost, get the same rows without computing them anew."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without having it installed.

    The package's functions are pickled by value, together with the module-level names they
    use, so no file has to reach the executors. Calling it again changes nothing.
    """
    cloudpickle.register_pickle_by_value(tablescout)
