"""Session helpers: a tuned SparkSession for command-line use and scratch locations.

Scratch data (checkpoints, staged runs of reports) always lives under the checkpoint
directory of the session, which on a cluster is a shared folder named by
``spark.checkpoint.dir``.  Only when nothing is configured (a laptop or a unit test) is a
local temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job of this library expects; AQE re-plans joins and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "shardpack", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardpack-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the checkpoint directory, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shardpack/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED_FLAG = "spark.shardpack.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once per application).

    Pandas UDFs and Arrow functions defined in the package are pickled by reference, so the
    workers import it.  The package is zipped on the driver and handed to the executors with
    ``addPyFile``.
    """
    import os
    import zipfile

    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="shardpack-"), "shardpack.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _dirs, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
