"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Bumped whenever the stored tables change layout, so new jobs never meet
# tables written in an older layout under the default warehouse.
WAREHOUSE_LAYOUT = "layout-2"
WAREHOUSE_CONF = "spark.tallyspark.warehouse"


def local_session(cores: int = 8, app_name: str = "tallyspark", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small splits keep all cores busy on sample tables.
        .config("spark.sql.files.maxPartitionBytes", "2m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and job outputs without an explicit path go under it. When the
    setting is absent on a local-mode session, a fresh folder is made and set,
    as tests do; on a cluster an absent setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in this run, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def warehouse_for(spark: SparkSession, source: str) -> str:
    """Default place for the stored tables built from one input folder.

    ``spark.tallyspark.warehouse`` wins when set; otherwise a folder under the
    shared checkpoint folder, named after the input so inputs never mix.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/warehouse"
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{WAREHOUSE_LAYOUT}/{tag}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python inside tasks need the package on every executor. It is
    zipped once per application on the driver, and Spark's own file server hands
    the archive to each executor, so no folder has to be shared for it.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tallyspark-package-")) / "tallyspark.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in sorted(root.rglob("*.py")):
            zf.write(file, Path("tallyspark") / file.relative_to(root))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)
