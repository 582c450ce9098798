"""Session helpers: recommended settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a local-mode session
with no such setting gets a private folder, because on one machine a local folder is shared
by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 128 * 1024**2, min_partitions: int = 200) -> dict:
    """Settings that keep shuffle and scan partitions near ``partition_bytes`` for a job
    reading ``input_bytes``.

    The initial shuffle partition count scales with the input, so even before adaptive
    coalescing no reducer receives far more than one partition's worth of a full shuffle;
    adaptive execution then merges small partitions and splits skewed ones. Scans are split
    at the same size.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "kestrel", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join handling on.

    Without ``master`` the one that the job was submitted with stays in force.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a private folder is created and
    registered as the checkpoint directory. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kestrel jobs")
    root = tempfile.mkdtemp(prefix="kestrel-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root; never reused."""
    return f"{checkpoint_root(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


def run_concurrently(*tasks):
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Jobs that each cannot fill the cluster -- two writes of small tables, say -- then share
    it instead of waiting for each other; on a busy cluster the scheduler queues them as
    usual. Results come back in order; the first failure is raised after all have ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
