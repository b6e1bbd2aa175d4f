"""Helpers shared by the corpus operators: words, packed rows and ranks without a hot task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: White space that separates words, beside the plain space.
OTHER_WHITE = "\t\n\x0b\x0c\r"
#: Size of the bitmap by which rows are picked from a large table.
FILTER_BITS = 1 << 26


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than ASCII white space.

    A null text has no words.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), OTHER_WHITE, " " * len(OTHER_WHITE))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def text_slices(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``limit`` bytes in their column ``text``.

    A longer text makes up a slice of its own. No text may be null.
    """
    for batch in batches:
        first, size = 0, 0
        for row, more in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if row > first and size + more > limit:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += more
        if first < batch.num_rows:
            yield batch.slice(first)


def packed(table: DataFrame) -> DataFrame:
    """The table with each row folded into one struct column ``row``.

    Operators add their own columns beside it, so no name in the table can clash with them.
    """
    return table.select(F.struct(*[F.col(f"`{name}`") for name in table.columns]).alias("row"))


def possibly_in(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Add ``possible``: false where ``key`` is surely none of the ``ids``, a table of one column.

    This picks rows without a shuffle of what they hold. The ids are hashed into a bitmap of
    FILTER_BITS, which is broadcast: 8 MB at most, whatever their number. The share of other rows
    that pass is the ids' share of the bits, so who needs exactly these ids joins what has passed.
    A null key never passes.
    """
    of_id = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(FILTER_BITS))
    bitmaps = (
        ids.where(F.col(ids.columns[0]).isNotNull())
        .groupBy(F.bitmap_bucket_number(of_id).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(of_id)).alias("bitmap"))
    )
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.expr("(shiftright(byte, bit) & 1) = 1")
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("bucket"), "left")
    return (
        found.withColumn("bit", bit % 8)
        .withColumn("byte", byte.cast("int"))
        .withColumn("possible", F.coalesce(is_set & key.isNotNull(), F.lit(False)))
        .select(*rows.columns, "possible")
    )


def ranked(rows: DataFrame, within: str, order: list[str], last: list[str]) -> DataFrame:
    """Add ``rank``: a gapless number from 0 within each value of ``within``.

    Rows rank by ``order`` first and then by ``last``. Each combination of ``order`` is
    counted and ranked by itself and then shifted by what comes before it, so one large
    value of ``within`` spreads over as many tasks as ``order`` has combinations in it.
    None of the columns may be null, except those in ``last``.
    """
    cell = [within, *order]
    before = Window.partitionBy(within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*cell)
        .agg(F.count("*").alias("cell_rows"))
        .withColumn("offset", F.coalesce(F.sum("cell_rows").over(before), F.lit(0)))
        .drop("cell_rows")
    )
    place = F.row_number().over(Window.partitionBy(*cell).orderBy(*last)) - 1
    return (
        rows.withColumn("place", place)
        .join(offsets, cell)
        .withColumn("rank", F.col("offset") + F.col("place"))
        .drop("offset", "place")
    )
