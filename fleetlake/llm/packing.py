"""Sharding: whole groups of documents packed into shards of near-equal size.

Best-fit decreasing: groups enter in descending order of size, each into the shard with the least
room that still holds it. A balanced tree over the shards' remaining room finds that shard in
logarithmic time. With a given number of shards, the smallest capacity at which they suffice is
found by trial.

Groups of one size form a class. The shard that takes the first of them stays the tightest until it
is full, so a class is dealt out in a few runs, and the packing handles classes instead of groups.
As d different sizes add up to d * d / 2 at least, there can't be many: 14 million for 100 TB at
the very worst, and far fewer for real texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import packed, possibly_in, ranked, read
from fleetlake.session import stage

#: Bytes that a document takes beside its text.
ROW_BYTES = 16


class RoomTree:
    """A balanced binary tree over capacities 0 to ``most``, holding bins by remaining room."""

    def __init__(self, most: int):
        self.levels = max(1, most.bit_length())
        self.held = [{} for _ in range(self.levels + 1)]  # by level: node -> bins below it
        self.bins: dict[int, list[int]] = {}

    def add(self, room: int, number: int) -> None:
        self.bins.setdefault(room, []).append(number)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        for level in range(self.levels + 1):
            node = room >> level
            self.held[level][node] = self.held[level].get(node, 0) + change

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room of at least ``size``."""
        if self.held[0].get(size):
            return self._take(size)
        for level in range(self.levels):  # up to the first larger sibling that holds a bin
            node = size >> level
            if node % 2 == 0 and self.held[level].get(node + 1):
                node += 1
                while level:  # and down to its least room
                    level -= 1
                    node = 2 * node if self.held[level].get(2 * node) else 2 * node + 1
                return self._take(node)
        return None

    def _take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return room, self.bins[room].pop()


Run = tuple[int, int, int]  # size, number of groups, bin


def best_fit_decreasing(classes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[Run] | None:
    """Deal out classes (size, number of groups) into bins of ``capacity``, opened as needed.

    Sizes must be above 0 and distinct. Returns None as soon as more than ``most`` bins are needed.
    """
    tree, opened, runs = RoomTree(capacity), 0, []
    for size, left in sorted(classes, reverse=True):
        if size > capacity:
            raise ValueError("a group is larger than the capacity")
        while left:
            found = tree.take_tightest(size)
            if found is None:
                if opened == most:
                    return None
                found, opened = (capacity, opened), opened + 1
            room, number = found
            taken = min(left, room // size)
            runs.append((size, taken, number))
            tree.add(room - taken * size, number)
            left -= taken
    return runs


def pack(classes: list[tuple[int, int]], shards: int) -> list[Run]:
    """Runs of groups for bins 0 to ``shards`` - 1, at the smallest capacity found to suffice.

    A group larger than an equal share of what is left gets a bin of its own.
    """
    sizes = dict(classes)
    total, first, runs = sum(size * count for size, count in classes), 0, []
    for size in sorted(sizes, reverse=True):
        while sizes[size] and first < shards - 1 and size * (shards - first) > total:
            runs.append((size, 1, first))
            sizes[size], total, first = sizes[size] - 1, total - size, first + 1
        if sizes[size]:
            break
    rest, bins = [(size, count) for size, count in sizes.items() if count], shards - first
    if not rest:
        return runs
    low = max(-(-total // bins), max(rest)[0])
    step = max(1, low // 10_000)
    extra, best = step, None
    while best is None:  # try more room in growing steps
        best = best_fit_decreasing(rest, low + extra, bins)
        low, extra = (low, extra) if best else (low + extra, 2 * extra)
    high = low + extra
    while high - low > step:  # and then halve the last step
        middle = (low + high) // 2
        found = best_fit_decreasing(rest, middle, bins)
        low, high, best = (low, middle, found) if found else (middle, high, best)
    return runs + [(size, count, first + number) for size, count, number in best]


def class_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Where the groups of each size go: ``class`` (the size) and ``runs``, a list of (last, shard).

    A group goes to the first run whose ``last`` is not below its name; the final run has none.
    ``groups`` has one row per ``group`` with ``class``.
    """
    spark = groups.sparkSession
    counts = groups.groupBy("class").count().collect()
    runs, places = {}, {}
    for size, count, number in pack([tuple(row) for row in counts], shards):
        places[size] = places.get(size, 0) + count
        runs.setdefault(size, []).append((places[size] - 1, number))
    # Only classes that are split need their groups in order, to find the name at each cut.
    cuts = [(size, place) for size, found in runs.items() for place, _ in found[:-1]]
    wanted = stage(spark.createDataFrame(cuts, "class long, rank long"), "class-cuts")
    split = groups.join(wanted.select("class").distinct(), "class", "left_semi")
    in_order = ranked(split.withColumn("start", F.substring("group", 1, 3)), "class", ["start"], ["group"])
    names = {
        (row["class"], row["rank"]): row["group"]
        for row in in_order.join(wanted, ["class", "rank"]).select("class", "rank", "group").collect()
    }
    table = [
        (size, [(names.get((size, place)), number) for place, number in found])
        for size, found in runs.items()
    ]
    schema = "class long, runs array<struct<last: string, shard: int>>"
    return stage(spark.createDataFrame(table, schema), "class-shards")


def shard_groups(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with ``group`` (not null) and ``size`` (above 0), keeping groups whole.

    All rows of a group must have the same size. Rows are not shuffled, except those that may have
    a copy: a row without one finds its shard by its own size and group.
    """
    groups = stage(
        rows.groupBy("group").agg(F.sum("size").alias("class"), F.count("*").alias("copies")),
        "group-sizes",
    )
    where = class_shards(groups.select("group", "class"), shards)
    repeated = groups.where("copies > 1").select("group", "class")
    marked = possibly_in(rows, F.col("group"), repeated.select("group"))
    single = marked.where(~F.col("possible")).withColumn("class", F.col("size"))
    copied = (
        marked.where("possible")
        .join(repeated, "group", "left")
        .withColumn("class", F.coalesce("class", "size"))
    )
    run = F.filter("runs", lambda r: r["last"].isNull() | (F.col("group") <= r["last"]))
    return (
        single.unionByName(copied)
        .join(where, "class")
        .withColumn("shard", run[0]["shard"])
        .select(*rows.columns, "shard")
    )


def with_size(rows: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes and ROW_BYTES) and ``group`` (equal texts) to packed rows.

    A null text has no bytes and is grouped with empty texts.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return rows.select(
        *rows.columns,
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.md5(text).alias("group"),
    )


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with ``shard``, equal texts together; an earlier column of that name goes."""
    kept = [f"row.`{name}`" for name in documents.columns if name.lower() != "shard"]
    return shard_groups(with_size(packed(documents)), shards).select(*kept, "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 shards of near-equal bytes.

    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    rows = with_size(packed(read(spark, folder, "documents").select("doc_id", "text"))).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        "group",
    )
    placed = stage(shard_groups(stage(rows, "document-sizes"), shards=40), "document-shards")
    # Ranked in parts of about 5,000 rows, so that a shard's slots are not one task's work.
    parts = placed.count() // (40 * 5_000) + 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    return ranked(placed.select("*", part), "shard", ["part"], ["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("rank").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
