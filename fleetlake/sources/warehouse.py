"""A warehouse of snapshots in which the load ledger decides what exists.

Each run writes its tables under an attempt of its own::

    <folder>/silver/attempt=<a>/dataset=<d>/snapshot=<s>/
    <folder>/gold/<table>/attempt=<a>/dataset=<d>/snapshot=<s>/
    <folder>/ledger/<version>.parquet

and then commits them by adding one file to the ledger.  Readers join the tables with the ledger, so
the attempts of failed or refused runs are never seen, whatever they left behind, and a retry needs no
clearing up.  A commit claims the next version of the ledger, and a version can be created only once:
of two runs that load a dataset at the same time one commits and the other is refused.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.sources.sinks import publish_once, write_table

LEDGER_COLUMNS = ["entry_id", "dataset", "seq", "content_hash", "snapshot", "committed_at"]
LEDGER_SCHEMA = (
    "entry_id long, dataset string, seq long, content_hash string, snapshot string, "
    "committed_at timestamp, attempt string"
)
PLACE = ["attempt", "dataset", "snapshot"]


class Warehouse:
    """Snapshot tables under ``folder``; ``landed`` holds ledger entries committed elsewhere."""

    def __init__(self, spark: SparkSession, folder: str, landed: DataFrame):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.landed = landed.select(*LEDGER_COLUMNS)

    def commits(self) -> DataFrame:
        """The ledger rows that this warehouse committed, with the attempt that holds each."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.folder}/ledger")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """All committed loads, landed ones included."""
        return self.landed.unionByName(self.commits().select(*LEDGER_COLUMNS))

    def new_attempt(self) -> str:
        return f"run-{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, table: str, attempt: str) -> str:
        """Write rows with ``dataset`` and ``snapshot`` to the attempt's part of a table."""
        path = f"{self.folder}/{table}/attempt={attempt}"
        return write_table(rows, path, partition_by=["dataset", "snapshot"], mode="errorifexists")

    def read(self, table: str, schema: str) -> DataFrame:
        """The committed rows of a table: its columns by ``schema``, then dataset and snapshot."""
        places = ", ".join(f"{name} string" for name in PLACE)
        try:
            stored = self.spark.read.schema(f"{schema}, {places}").parquet(f"{self.folder}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], f"{schema}, {places}")
        committed = stored.join(self.commits().select(*PLACE), PLACE, "left_semi")
        return committed.select(*[name for name in stored.columns if name != "attempt"])

    def _version(self) -> int:
        files = self.commits().inputFiles()
        return max((int(file.rsplit("/", 1)[1].split(".")[0]) for file in files), default=0)

    def commit(self, entries: DataFrame, attempt: str) -> set[str]:
        """Commit ``dataset, seq, content_hash, snapshot`` rows at once; return refused datasets.

        A dataset is refused as a whole if one of its numbers ``seq`` was taken since they were
        given out; the other datasets are committed.  ``entries`` has one row per load.
        """
        while True:
            version = self._version() + 1
            known = self.ledger()
            taken = entries.join(known, ["dataset", "seq"], "left_semi").select("dataset").distinct()
            refused = {row["dataset"] for row in taken.collect()}
            free = entries.join(taken, "dataset", "left_anti")
            last = known.agg(F.coalesce(F.max("entry_id"), F.lit(-1))).first()[0]
            rows = free.select(
                (last + F.row_number().over(Window.orderBy("dataset", "seq"))).cast("long").alias("entry_id"),
                "dataset",
                "seq",
                "content_hash",
                "snapshot",
                F.current_timestamp().alias("committed_at"),
                F.lit(attempt).alias("attempt"),
            )
            draft = f"{self.folder}/work/{attempt}/commit-{version}-{uuid.uuid4().hex[:8]}"
            rows.coalesce(1).write.parquet(draft)
            written = self.spark.read.schema(LEDGER_SCHEMA).parquet(draft)
            if written.isEmpty():
                return refused
            (file,) = written.inputFiles()
            if publish_once(self.spark, file, f"{self.folder}/ledger/{version:020d}.parquet"):
                return refused
