"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

#: Settings every job here relies on. UTC keeps zone-less times stable; AQE
#: coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Private scratch folders of local sessions without a configured one, by application.
_LOCAL_SCRATCH: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder (one per application,
    also used for RDD checkpoints); on a cluster the setting is required,
    since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    app = sc.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="rillet-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[app], "rdd"))
    return _LOCAL_SCRATCH[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below :func:`scratch_root` for ``name``."""
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if _JOB_SCRATCH.get() is not None:
        _JOB_SCRATCH.get().append(path)
    return path


#: Folders named for the job that is running, if it frees them.
_JOB_SCRATCH: ContextVar[list[str] | None] = ContextVar("job_scratch", default=None)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job (its first argument a session) that writes all its results before it returns.

    When it ends, also by an error, the scratch folders made for it during the call are deleted.
    """
    @wraps(job)
    def run(spark: SparkSession, *args: object, **kwargs: object) -> object:
        made: list[str] = []
        token = _JOB_SCRATCH.set(made)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _JOB_SCRATCH.reset(token)
            for folder in made:
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return run
