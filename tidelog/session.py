"""Session settings and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution (runtime
# coalescing and skew splitting of shuffles, broadcasts decided on measured
# sizes rather than estimates), and Arrow batches for the Python processors.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only once its size is measured at run time.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing(input_bytes: int, task_slots: int, shuffle_fraction: float = 0.3,
           target_partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Shuffle and scan settings for logs of `input_bytes` on `task_slots` cores.

    The jobs decode, filter and project before they shuffle, so a shuffle
    carries about `shuffle_fraction` of the input.  Shuffles start with enough
    partitions for about `target_partition_bytes` each (at least two waves of
    tasks); adaptive execution then coalesces small ones, splits skewed ones
    and decides broadcasts on measured sizes.  Scans split files into chunks
    of the same size.  For 100 TB on 8,000 cores: about 200,000 scan tasks and
    61,000 initial shuffle partitions of 512 MB.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(2 * task_slots, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }


def build_session(master: str | None = None, app: str = "tidelog", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings; `conf` entries override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Streaming checkpoints, written tables and lineage cuts go below it, so on a
    cluster they live on shared storage that survives the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example"
            " a distributed file system path) before running jobs that write state"
        )
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to `path` on whatever file system the work folder is on."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of `spark`'s executors.

    The package is zipped once per SparkContext into the work folder and added
    with `addPyFile`, so the executors need nothing installed.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import io
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tidelog", os.path.relpath(full, pkg_dir)))
    archive = new_work_path(spark, "pyfiles") + "/tidelog.zip"
    write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def ship_to_executors(spark: SparkSession) -> None:
    """Ship the package for jobs with streaming state.

    Streaming state runners start before shipped files are on their path, so
    the package's own classes and functions are also pickled by value.
    """
    ship_package(spark)
    from pyspark import cloudpickle

    import tidelog

    cloudpickle.register_pickle_by_value(tidelog)
