"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder that every executor can
reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
this module reads it from the session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Session settings the jobs are written for.  Adaptive execution re-plans
#: joins from measured sizes and splits skewed partitions (the catalog has
#: hot keys such as the ``Unknown`` placeholder and one very busy title).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "reelhouse.warehouse.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "reelhouse") -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    ``reelhouse.warehouse.dir`` wins when set; otherwise a ``reelhouse``
    folder inside ``spark.checkpoint.dir``.  Raises when neither is set,
    because a folder on one machine would not survive executor loss.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if base:
            base = base.rsplit("/", 1)[0]
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or reelhouse.warehouse.dir) "
            "to a location every executor can reach")
    return base.rstrip("/") + "/reelhouse"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/_checkpoints")


def new_run_id() -> str:
    """A sortable id for one run of a job: UTC time then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``reelhouse`` importable by Python workers that run its pandas UDFs.

    On a cluster the package is normally installed on every node or passed
    with ``--py-files``.  When it is not importable there, this zips the
    package once into the shared folder and adds it with ``addPyFile``, which
    distributes it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = shared_dir(spark)
    if "://" in target_dir and not target_dir.startswith("file:"):
        _SHIPPED.add(key)  # remote storage: the package is expected to be installed on the nodes
        return
    target_dir = target_dir.removeprefix("file:")
    os.makedirs(f"{target_dir}/_pyfiles", exist_ok=True)
    archive = f"{target_dir}/_pyfiles/reelhouse-{new_run_id()}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
