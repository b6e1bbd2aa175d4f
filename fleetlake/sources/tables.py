"""Reading the landed tables of a fleet data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
directory of part files).  Reads are lazy: Catalyst prunes columns and pushes filters such
as ``release_id = R`` into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "fleet_bronze",
    "fleet_releases",
    "portal_replies",
    "landed_files",
    "load_ledger",
    "dim_uf",
    "dim_montadoras",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class FleetTables:
    """Named access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in FLEET_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for streaming the table stored at ``path``.

    A table stored as a folder of part files is watched as it is; a table stored as a
    single file is watched through its parent folder, filtered to that file name.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
        parent, name = str(hpath.getParent()), hpath.getName()
    except Exception:  # sessions without a local SparkContext: local paths only
        import os

        is_file = os.path.isfile(path)
        parent, name = os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
    return (parent, name) if is_file else (path, None)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files under ``path`` as a file stream, with the batch table's schema.

    A micro-batch takes ``max_files_per_trigger`` files, or with None as many as make up 1 GB.
    """
    schema = spark.read.parquet(path).schema
    folder, name_filter = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", 1 << 30)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)
