"""Session helpers: a configured SparkSession and the shared work folder."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job of this library is written for.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "retail_kpi", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Taken from the SparkContext or the ``spark.checkpoint.dir`` setting. When
    neither is set and Spark runs in local mode, a fresh temporary folder is
    created and registered; on a cluster an unset folder is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="retail-kpi-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


_temporary: ContextVar[list | None] = ContextVar("temporary", default=None)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    folder = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if _temporary.get() is not None:
        _temporary.get().append(folder)
    return folder


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete all work folders that are named inside the block when it ends.

    A job with large intermediate results stores what it returns in a folder named before the block.
    """
    made: list = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with its lineage cut.

    Used where one intermediate result feeds several jobs; the checkpoint
    is reliable storage, so a lost executor does not force a recomputation
    from the raw feed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
