"""A Spark session with the settings the feed's jobs expect."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "hotfeed",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    UTC session time, AQE on, the web UI off.  Clusters should configure
    their own session; the library only reads settings from it.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streaming state (seen log positions, running counts) lives in
               # RocksDB rather than on the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.driver.memory", os.environ.get("HOTFEED_DRIVER_MEMORY", "8g")))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh scratch
    folder; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if conf:
        jdir = sc._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            sc.setCheckpointDir(conf)
        return conf
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder on the cluster")
    path = tempfile.mkdtemp(prefix="hotfeed-ckpt-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get()
