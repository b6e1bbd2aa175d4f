"""How jobs over all releases share out their work: what must not grow with the lines."""

import os

from pyspark.sql import functions as F

from fleetlake.plans import audits
from fleetlake.session import TASK_ROWS, spread
from fleetlake.sources.tables import FleetTables
from fleetlake.streaming.fleet_totals import fleet_stream_totals


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark, folder):
    """Two releases of one line each, in one file per release; made up for the test."""
    lines = [(r, 2, "PEDRA", "TOWN", "VOLTARA/A", "2020", str(r), None) for r in (1, 2)]
    fields = "uf string, municipio string, marca_modelo string, ano_fabricacao_veiculo_crv string, qtd_veiculos string, obs string"
    bronze = spark.createDataFrame(lines, f"release_id long, line_no long, {fields}")
    bronze = bronze.withColumn("landed_at", F.current_timestamp()).repartitionByRange(2, "release_id")
    bronze.write.parquet(f"{folder}/fleet_bronze.parquet")
    spark.createDataFrame([(1, 2024), (2, 2025)], "release_id long, snapshot_year int").write.parquet(
        f"{folder}/fleet_releases.parquet"
    )
    spark.createDataFrame([("PEDRA", "PB", True)], "uf_original string, uf_canonica string, ativo boolean").write.parquet(
        f"{folder}/dim_uf.parquet"
    )
    spark.createDataFrame(
        [(1, "VOLTARA", "VOLTARA")], "rule_order int, padrao_match string, montadora_canonica string"
    ).write.parquet(f"{folder}/dim_montadoras.parquet")
    return folder


def test_stream_takes_small_files_together(spark, workdir):
    out = os.path.join(workdir, "out")
    totals = fleet_stream_totals(spark, tables(spark, workdir), output_dir=out)
    assert sorted(map(tuple, totals.collect())) == [(1, "PB", 1), (2, "PB", 2)]
    assert [d for d in os.listdir(f"{out}/sums") if d.startswith("batch=")] == ["batch=0"]


def test_more_rows_get_more_tasks(spark):
    rows = spark.range(100).withColumn("line_no", F.col("id") % 7)
    assert spread(rows, ["id"], 3 * TASK_ROWS).rdd.getNumPartitions() == 4
    copies = audits.line_copies(rows.withColumnRenamed("id", "release_id").withColumn("release_id", F.lit(1)))
    assert sorted(r["copies"] for r in copies.collect()) == [14] * 5 + [15] * 2
