"""Session helpers: a sensible local session, checkpoint and output locations.

On a cluster the session comes from the launcher; the helpers here only read
its settings.  ``local_session`` exists for tests and single-machine runs.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "tessera", scratch: str | None = None) -> SparkSession:
    """A local session tuned for small inputs (few shuffle partitions, AQE on).

    ``scratch`` (a fresh folder) holds the warehouse and the checkpoint folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")).config(
            "spark.checkpoint.dir", os.path.join(scratch, "checkpoints")
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_by_value(module) -> None:
    """Pickle functions of ``module`` by value, so Python workers need not import it.

    Used by modules whose functions run inside ``mapInPandas`` or UDF tasks.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``
    from the session configuration.  Where neither is set, a session on one machine
    gets a temporary folder; a cluster job raises, as it must checkpoint to shared
    storage, never to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="checkpoints-")
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Default folder for job outputs: ``tessera_output`` under the warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "tessera_output")


def output_path(spark: SparkSession, job: str, part: str = "") -> str:
    """Folder for output ``part`` of ``job`` below :func:`output_root`."""
    return os.path.join(output_root(spark), job, part) if part else os.path.join(output_root(spark), job)


def state_path(spark: SparkSession, job: str) -> str:
    """Folder for streaming state of ``job`` under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "streams", job)


def run_id() -> str:
    """A short unique tag for one run (used to name scratch tables)."""
    return uuid.uuid4().hex[:12]
