"""Publish the outputs of a run as a whole.

Every run writes into a folder of its own below ``<root>/runs``. Publishing
adds one empty marker file, named by a growing number and the run, to
``<root>/published``. Readers follow the last marker, so they see all outputs
of a run at once or none, and creating an empty file is atomic on every file
system. Going back to an earlier run publishes it again; nothing is computed
or copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _markers(spark: SparkSession, root: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def new_run() -> str:
    """Name of a new run; it writes below :func:`run_folder`."""
    return uuid.uuid4().hex[:12]


def run_folder(root: str, run: str) -> str:
    return f"{root}/runs/{run}"


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make ``run`` the one that readers see, whether it is new or an earlier one."""
    markers = _markers(spark, root)
    number = int(markers[-1].split("-")[0]) + 1 if markers else 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published/{number:012d}-{run}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def published_run(spark: SparkSession, root: str) -> str | None:
    """The run that readers see; None before the first is published."""
    markers = _markers(spark, root)
    return markers[-1].split("-")[1] if markers else None


def published_folder(spark: SparkSession, root: str) -> str:
    """The folder with all outputs of the run that readers see.

    Ask once per job and read every table from the answer: a run published in
    between then changes nothing.
    """
    run = published_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no run has been published in {root}")
    return run_folder(root, run)
