"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry.  Adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, which is what keeps broadcasts of
# small sides behind a measured size and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about this size after coalescing; start from a
    # generous spark.sql.shuffle.partitions and let adaptive execution merge.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen edit ids, window counts) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.

    ``shuffle_partitions`` should be about the largest shuffled input divided
    by 256 MB; adaptive execution coalesces smaller stages.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a
    machine-local folder on a cluster: that would lose data with an executor.
    In local mode (``local[...]`` master: one machine is the whole cluster)
    an unset setting is filled with a new temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="planforge-")
        if d:  # make DataFrame.checkpoint() use the same folder
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder unique to one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/planforge/{job}-{uuid.uuid4().hex[:12]}"
