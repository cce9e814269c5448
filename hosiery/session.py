"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins at run time from the
# real shuffle sizes (a join side becomes a broadcast only when it is measured
# small), splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hosiery",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    put their streaming progress and lineage cuts below it, so it must be a
    folder every executor can reach (HDFS, object store, shared volume).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///checkpoints) before running stateful jobs")
    return root.rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/hosiery/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Location of one landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
