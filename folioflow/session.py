"""Session helpers: where jobs keep the tables they write.

Jobs write their outputs (curated tables, quarantine, outbox, streaming
checkpoints) under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each run gets its own sub-folder, so a run never
deletes anything it did not create.  Only a local session without that
setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions with each Python task instead of importing them there.

    Modules whose code runs inside ``mapInPandas`` call this on import, so a
    cluster's executors need not have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without one (as in tests) is given a fresh scratch
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    scratch = tempfile.mkdtemp(prefix="folioflow-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "folioflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")
