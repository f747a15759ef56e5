"""Session-level settings shared by the jobs: work folders and scan sizing."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

ROWS_PER_BUCKET_KEY = "clickflow.scan.rowsPerBucket"
MIN_BUCKETS_KEY = "clickflow.scan.minBuckets"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
SHIP_PACKAGE_KEY = "clickflow.shipPackage"
PARQUET_VERSION_KEY = "parquet.writer.version"

_shipped_to: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, lineage cuts and job output tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may run
    without one; it then gets a fresh temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; set it to a folder that all "
                "executors share before running clickflow jobs"
            )
        folder = tempfile.mkdtemp(prefix="clickflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/clickflow/{job}/{uuid.uuid4().hex}"


def write_differences(spark: SparkSession) -> None:
    """Let Parquet files hold long columns as differences, so that evenly spaced numbers take next to no room.

    This needs pages of the format's second version. It holds for all files
    that the session writes from now on, unless ``parquet.writer.version`` was set before.
    """
    if spark.conf.get(PARQUET_VERSION_KEY, None) is None:
        spark.conf.set(PARQUET_VERSION_KEY, "PARQUET_2_0")


def _package_zip() -> bytes:
    """This package's modules as zip bytes, paths relative to its parent."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    return buf.getvalue()


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file through Hadoop's file system, so any shared store works."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    Python-side operators (stateful streaming processors, per-task Arrow
    functions) are pickled by reference to their module, so each executor must
    be able to import ``clickflow``. The package is zipped once per Spark
    application into the shared work folder and handed to ``addPyFile``,
    which distributes it to every executor, including ones that join later.
    Set ``clickflow.shipPackage`` to ``false`` where the package is installed
    on the executors already.
    """
    if spark.conf.get(SHIP_PACKAGE_KEY, "true").lower() == "false":
        return
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    archive = f"{run_dir(spark, 'package')}/clickflow.zip"
    _write_bytes(spark, archive, _package_zip())
    sc.addPyFile(archive)
    # The driver-side Python process of a stateful streaming operator reads
    # its search path from the functions' environment, not from addPyFile;
    # addPyFile keeps a copy in the driver's SparkFiles folder.
    local = os.path.join(SparkFiles.getRootDirectory(), "clickflow.zip")
    path = sc.environment.get("PYTHONPATH")
    sc.environment["PYTHONPATH"] = f"{local}{os.pathsep}{path}" if path else local
    _shipped_to.add(sc.applicationId)


def rows_per_bucket(spark: SparkSession) -> int:
    """Target rows per arrival bucket of the prefix scan (see operators.prefix)."""
    return int(spark.conf.get(ROWS_PER_BUCKET_KEY, str(DEFAULT_ROWS_PER_BUCKET)))


def min_buckets(spark: SparkSession) -> int:
    """Fewest arrival buckets, so that even small inputs use every core."""
    value = spark.conf.get(MIN_BUCKETS_KEY, None)
    if value:
        return int(value)
    return max(1, spark.sparkContext.defaultParallelism)


# Settings for large clusters. Shuffle partitions start high and adaptive
# execution coalesces them to the advisory size, so a stage's partitions
# fit executor memory at any input size; skewed join partitions are split;
# streaming state lives in RocksDB, which spills beyond memory.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``conf`` (by default :data:`LARGE_CLUSTER_CONF`) to a session builder."""
    for key, value in (conf or LARGE_CLUSTER_CONF).items():
        builder = builder.config(key, value)
    return builder
