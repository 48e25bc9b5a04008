"""Where jobs put the files they make.

Jobs write their outputs and hand-offs below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never to a machine-local folder, so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is set, a local-mode session gets a fresh folder of its own; a
    cluster session must name a shared one in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their "
            "outputs and lineage cuts"
        )
    root = tempfile.mkdtemp(prefix="tidewise-")
    log.warning("spark.checkpoint.dir is not set; using %s for this local session", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/tidewise/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from :func:`work_dir` and needs no more."""
    if not path.startswith(f"{checkpoint_root(spark)}/tidewise/"):
        raise ValueError(f"{path} is no work folder")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
