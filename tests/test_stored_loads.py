"""How the rows of one large release are shared out when it is stored."""

from glob import glob

from fleetlake.plans.refresh import LOADS_SCHEMA, store_loads
from fleetlake.sources.warehouse import LEDGER_SCHEMA, Warehouse


def test_a_release_is_stored_by_many_tasks(spark, workdir):
    house = Warehouse(spark, workdir, spark.createDataFrame([], LEDGER_SCHEMA))
    loads = spark.createDataFrame([(1, "d", "d_2024_01", 1, "hash", None)], LOADS_SCHEMA)
    silver = spark.range(0, 30, 1, 3).selectExpr(
        "1L AS release_id", "'PB' AS uf", "'TOWN' AS municipio", "'VOLTARA' AS montadora", "'A' AS modelo",
        "2020 AS ano_fabricacao", "id AS quantidade_veiculos", "4 AS idade_veiculo",
    )
    done, refused = store_loads(house, loads, silver, silver.limit(0))
    assert [(r["silver_rows"], r["total_veiculos"]) for r in done.collect()] == [(30, 435)] and not refused
    assert len(glob(f"{workdir}/silver/attempt=*/dataset=d/snapshot=d_2024_01/*.parquet")) == 3
