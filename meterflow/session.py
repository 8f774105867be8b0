"""Session helpers: shared work folders and derived sessions.

Jobs that materialise intermediate tables, stream checkpoints or document
stores write below the folder that the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a private temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only when none is set.

    The folder comes from ``spark.checkpoint.dir``, or else from a checkpoint
    folder already given to the SparkContext. Only a local-mode session with
    neither gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="meterflow-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Private folders of local sessions that were started without a checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/meterflow/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Run ``df`` now and return its rows from a table in the shared folder.

    Later steps neither repeat the work nor depend on the executors that did it,
    and Spark knows the size of the table when it picks a join.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def derived_session(spark: SparkSession, conf: dict[str, str]):
    """A sibling session with its own SQL settings; the caller's stay untouched.

    Sessions share the SparkContext, cache and global temporary views but not
    SQL configuration, so per-job settings such as the shuffle partition count
    can differ without affecting other work.
    """
    other = spark.newSession()
    for key, value in conf.items():
        other.conf.set(key, value)
    yield other
