"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the operators are designed for: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions are sized at run time: start high enough for the largest
    # stage and let adaptive execution coalesce to about 128 MiB per partition.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dimension tables (the SKU and store dimensions, projected to key and
    # attributes) are broadcast when their estimated size is under 64 MiB, so the
    # sales fact is not shuffled to meet them; larger ones sort-merge, and adaptive
    # execution splits a hot key's partition. Estimates come from Parquet file sizes
    # (compressed), hence the margin below the memory a broadcast may take.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming state (dedup keys) lives in RocksDB on local disk
    # of each executor and is checkpointed with the query, not held on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shelfwise", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (and any overrides in ``conf``).

    On a cluster also consider ``spark.sql.adaptive.coalescePartitions.parallelismFirst=false``
    so that adaptive execution sizes shuffle partitions by the advisory size
    rather than by the default parallelism."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        found = _LOCAL_FALLBACK.get(id(sc))
        if found is None:
            found = _LOCAL_FALLBACK[id(sc)] = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


# Version of the output layout (tables, streaming checkpoints and their state).
# A change that makes earlier streaming state unreadable bumps it, so jobs start
# from fresh checkpoints instead of resuming from incompatible ones.
OUTPUT_LAYOUT = "v9"


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder, under the shared checkpoint folder, where a job publishes its tables.

    Keyed by layout version, job name and input folder so that reruns over the
    same input replace (or, for streams, resume) their own earlier output and
    nothing else.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shelfwise-out/{OUTPUT_LAYOUT}/{job}/{tag}"
