"""Session helpers: where jobs keep intermediate tables and run state.

Intermediate tables (roll-ups that cut lineage, staged payloads, stream checkpoints) go to
the shared folder the cluster names in ``spark.checkpoint.dir``, never to a machine-local
temporary folder, so they survive the loss of an executor.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set; otherwise a
    folder under the session's warehouse directory, where Spark itself keeps managed
    tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            configured = None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        if not spark.conf.get("spark.master", "local").startswith("local") and re.match(
            r"file:|/", warehouse
        ):
            raise RuntimeError(
                "spark.checkpoint.dir is not set and the warehouse is a local folder; executors "
                "need a folder that they share"
            )
        configured = f"{warehouse.rstrip('/')}/_fleetlake_checkpoints"
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/fleetlake/{purpose}-{uuid.uuid4().hex[:12]}"


#: About how many rows :func:`spread` gives to one task.
TASK_ROWS = 500_000


def spread(df, keys, rows: int):
    """Deal ``df`` out by ``keys`` to more tasks the more ``rows`` it has.

    So the memory of a task stays the same however large the table is.  Groups and windows
    whose keys include ``keys`` need no further shuffle.
    """
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def stage(df, purpose: str):
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage at a point that survives executor loss, and gives the planner the
    table's real size (so a small result is broadcast and a large one is not).
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
