"""From landed portal payloads to Silver and Gold, for all datasets of the portal at once.

The datasets go through each step together, so the number of Spark jobs does not grow with them,
while each keeps an outcome of its own: a failed reply, a damaged payload or a snapshot that exists
already stops only its dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import ledger
from fleetlake.plans.ingest import BRONZE_SCHEMA, land_payloads, staged_lines
from fleetlake.plans.refresh import LOADS_SCHEMA, open_warehouse, store_loads
from fleetlake.plans.releases import snapshot_name
from fleetlake.plans.silver import SILVER_COLUMNS, check_dimensions, conform_lines
from fleetlake.session import scratch_dir, stage
from fleetlake.sources import payloads as pl
from fleetlake.sources.tables import FleetTables


def utc(landed_at: Column) -> Column:
    """A time as UTC shows it, whatever the time zone of the session."""
    return F.to_utc_timestamp(landed_at, F.current_timezone())


def conform_payloads(t: FleetTables, lines: DataFrame, keep: list[str]) -> DataFrame:
    """Silver rows of payload lines, which have the canonical source columns and ``landed_at``.

    The snapshot year is that of the landing.  Fails if an active state key repeats.
    """
    n_rules = check_dimensions(t.dim_uf, t.dim_montadoras)
    source = lines.select(
        *keep,
        "uf",
        "municipio",
        "marca_modelo",
        F.col("ano_fabricacao").alias("ano_fabricacao_veiculo_crv"),
        F.col("quantidade_veiculos").alias("qtd_veiculos"),
        F.lit(None).cast("string").alias("obs"),
        F.year(utc(F.col("landed_at"))).alias("snapshot_year"),
    )
    return conform_lines(
        source, t.dim_uf, t.dim_montadoras, F.col("snapshot_year"), n_rules, keep=keep
    )


def payload_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every accepted landed payload, with file and line number.

    Lines whose label no rule classifies are dropped.  The files left out, with the reason, are in
    :func:`fleetlake.plans.ingest.rejected_payloads`.
    """
    t = FleetTables(spark, root)
    lines = pl.scan_landed_payloads(t.landed_files, staged_lines(spark, t.landed_files))
    landed = t.landed_files.select("file_id", "landed_at")
    return conform_payloads(t, lines.join(landed, "file_id"), ["file_id", "line_no"])


def _predecessor_files(t: FleetTables, loads: DataFrame, committed: DataFrame) -> DataFrame:
    """The accepted payload behind each load's previous snapshot: load_id, file_id, landed_at."""
    last = committed.groupBy("dataset", F.col("snapshot").alias("previous_snapshot")).agg(
        F.max_by("content_hash", "seq").alias("content_hash")
    )
    wanted = loads.select("load_id", "dataset", "previous_snapshot").join(last, ["dataset", "previous_snapshot"])
    files = pl.content_hash(t.landed_files.join(wanted, "dataset", "left_semi"))
    # Files of equal content are accepted alike, so the first stands for all.
    return (
        files.join(wanted, ["dataset", "content_hash"])
        .groupBy("load_id")
        .agg(F.min(F.struct("file_id", "landed_at")).alias("file"))
        .select("load_id", "file.*")
    )


def portal_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Take each dataset of the portal from its payload through Bronze, Silver and Gold.

    One row per dataset with its ``status``: those of the Bronze landing, but ``committed`` where
    the payload became a new snapshot, or ``conflict`` where that snapshot exists already or
    another run committed to the dataset in the meantime.  Bronze tables are written under
    ``<warehouse>/bronze``; Silver and Gold can be seen once the ledger lists their snapshot, and
    a run that was stopped can be repeated.
    """
    t = FleetTables(spark, root)
    check_dimensions(t.dim_uf, t.dim_montadoras)
    wh = open_warehouse(spark, t, warehouse or scratch_dir(spark, "warehouse"))
    committed = wh.ledger()
    bronze = f"{wh.folder}/bronze"
    datasets = land_payloads(t, committed, bronze)
    day = utc(F.col("landed_at"))
    snapshot = F.when(F.col("status") == "landed", snapshot_name(F.col("dataset"), F.year(day), F.month(day)))
    datasets = ledger.snapshot_conflicts(datasets.withColumn("snapshot", snapshot), committed)
    datasets = ledger.previous_committed(datasets, committed, key="dataset")
    latest = ledger.ledger_state(committed).select("dataset", F.col("seq").alias("latest_seq"))
    datasets = stage(
        datasets.join(latest, "dataset", "left").select(
            "dataset",
            F.when(F.col("conflict"), F.lit("conflict")).otherwise(F.col("status")).alias("status"),
            "snapshot",
            "previous_snapshot",
            "content_hash",
            "file_id",
            "landed_at",
            F.col("slug").alias("bronze_name"),
            (F.coalesce("latest_seq", F.lit(0)) + 1).alias("seq"),
            F.monotonically_increasing_id().alias("load_id"),
        ),
        "portal-datasets",
    )
    loads = datasets.where("status = 'landed'")

    # Silver comes from the Bronze tables as they were landed.
    raw = spark.read.schema(BRONZE_SCHEMA).parquet(bronze)
    raw = raw.join(
        loads.select("dataset", "bronze_name", "file_id", "landed_at", F.col("load_id").alias("release_id")),
        ["dataset", "bronze_name", "file_id"],
    )
    current = pl.raw_columns(raw, keys=["release_id"])

    # Predecessors have negative numbers, so that a payload can stand on both sides.
    before = stage(_predecessor_files(t, loads, committed), "portal-predecessors")
    files = t.landed_files.join(before, "file_id", "left_semi")
    lines = pl.scan_landed_payloads(files, staged_lines(spark, files)).join(before, "file_id")
    previous = lines.withColumn("release_id", -1 - F.col("load_id"))
    columns = ["release_id", "landed_at", *pl.REQUIRED_COLUMNS]
    silver = stage(
        conform_payloads(t, current.select(columns).unionByName(previous.select(columns)), ["release_id"]),
        "portal-silver",
    )
    with_silver = lines.select("load_id").distinct().withColumn("previous_release_id", -1 - F.col("load_id"))
    entries = loads.join(with_silver, "load_id", "left").withColumnRenamed("load_id", "release_id")
    names = [column.strip().split(" ")[0] for column in LOADS_SCHEMA.split(",")]
    done, refused = store_loads(
        wh, stage(entries.select(names), "portal-loads"), silver.where("release_id >= 0"),
        silver.where("release_id < 0").select("release_id", *SILVER_COLUMNS),
    )

    out = datasets.join(done.withColumnRenamed("release_id", "load_id"), "load_id", "left")
    status = (
        F.when(F.col("status") != "landed", F.col("status"))
        .when(F.col("dataset").isin(*refused), F.lit("conflict"))
        .otherwise(F.lit("committed"))
    )
    out = out.withColumn("status", status)
    is_done = F.col("status") == "committed"
    return out.select(
        "dataset",
        "status",
        "snapshot",
        F.when(is_done, F.col("previous_snapshot")).alias("previous_snapshot"),
        F.when(is_done, F.col("silver_rows")).otherwise(F.lit(0)).alias("silver_rows"),
        F.when(is_done, F.col("total_veiculos")).otherwise(F.lit(0)).alias("total_veiculos"),
        F.when(is_done, F.col("gold_tables")).otherwise(F.array().cast("array<string>")).alias("gold_tables"),
    )
