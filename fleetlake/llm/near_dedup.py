"""Near-duplicate documents: DartMinHash signatures, banded joining and exact comparison.

Documents are compared by their shingles of five words, weighted by how often they occur. To
sign a document, darts are thrown into the region that each shingle's weight spans: how many
darts hit and where follows from the shingle's hash alone, so that two documents share the darts
in the weight that they share. Of the darts that fall on one coordinate of the signature, the
earliest stays. The chance that two signatures agree in a coordinate is the weighted Jaccard
similarity of the documents. Documents that agree in a whole band of coordinates are compared
exactly, and those at or above the threshold are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetlake.llm.components import connected
from fleetlake.llm.rows import packed, possibly_in, read, words
from fleetlake.session import stage

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
#: Documents of one bucket that a task compares at once; larger buckets are dealt out in pairs of blocks.
BLOCK = 1024

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit values (the finishing steps of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def elements(words_hashed: np.ndarray) -> np.ndarray:
    """The weighted shingles of a document as a sorted set, from the hashes of its words.

    A shingle that occurs n times gives n elements, one for each layer of its weight, so that
    the Jaccard similarity of two such sets is the weighted one of the documents. A document of
    one to four words is one shingle; one without words has none.
    """
    if not len(words_hashed):
        return np.empty(0, np.uint64)
    size = min(SHINGLE, len(words_hashed))
    found = np.zeros(len(words_hashed) - size + 1, np.uint64)
    for i in range(size):
        found = _mixed(found + words_hashed[i : i + len(found)])
    found.sort()
    starts = np.r_[True, found[1:] != found[:-1]]
    if not starts.all():
        place = np.arange(len(found))
        layer = place - np.maximum.accumulate(np.where(starts, place, 0))
        found = np.where(layer, _mixed(found + layer.astype(np.uint64) * _STEP), found)
        found.sort()
    return found


def dart_minhash(streams: np.ndarray, size: int) -> np.ndarray:
    """The signature of a weighted set: the earliest dart on each of ``size`` coordinates.

    Each element is a unit of weight that is hit by its own stream of darts, one in a unit of
    time on average, at times that follow from its hash. Darts are thrown until every coordinate
    is hit.
    """
    until = size * (np.log(size) + 3) / len(streams)
    while True:
        darts, times = _thrown(streams, until)
        darts = darts[np.argsort(times)[::-1]]
        coordinate = (((darts >> _HALF) * np.uint64(size)) >> _HALF).astype(np.int64)
        signature = np.zeros(size, np.uint64)
        signature[coordinate] = darts  # the last one written, the earliest dart, stays
        if signature.all():
            return signature
        until *= 2


def _thrown(streams: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """All darts of the streams before a time: their hashes and times."""
    found, now, number = [], np.zeros(len(streams)), 1
    block = int(until + 2 * until**0.5) + 1
    while len(streams):
        steps = np.arange(number, number + block, dtype=np.uint64) * _STEP
        darts = _mixed(streams[:, None] + steps)
        waits = -np.log(((darts * _MIX[0] >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        times = now[:, None] + np.cumsum(waits, axis=1)
        early = times < until
        found.append((darts[early], times[early]))
        on = early[:, -1]
        streams, now, number = streams[on], times[on, -1], number + block
    return np.concatenate([d for d, _ in found]), np.concatenate([t for _, t in found])


def _each(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The elements of each document of a batch with a list column ``words``."""
    lists = batch.column("words")
    hashed = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = lists.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield elements(hashed[start:end])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, bands = [], np.zeros((batch.num_rows, BANDS), np.uint64)
        bands += np.arange(BANDS, dtype=np.uint64)
        for keys, found in zip(bands, _each(batch)):
            contents.append(f"{int(found.sum()):x}-{int(_mixed(found).sum()):x}-{len(found)}")
            if len(found):
                for column in dart_minhash(found, BANDS * BAND_ROWS).reshape(BANDS, -1).T:
                    keys[:] = _mixed(keys * np.uint64(31) + column)
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        flat = pa.array(bands.reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(contents, pa.string()), pa.ListArray.from_arrays(ends, flat)],
            ["doc_id", "content", "bands"],
        )


def _as_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets to compare, by the upper half of each hash: two sets of a million elements then share
    some 200 by chance, which moves their similarity by 0.0002."""
    for batch in batches:
        found = [np.unique((x >> _HALF).astype(np.uint32)).view(np.int32) for x in _each(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "elements"]
        )


def _hashed(documents: DataFrame) -> DataFrame:
    """doc_id and the hashes of the words of the text in lower case."""
    return documents.select(
        "doc_id", F.transform(words(F.lower("text")), lambda w: F.xxhash64(w)).alias("words")
    )


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, ``content`` (equal for equal shingles) and the hash of each band."""
    return _hashed(documents).mapInArrow(
        _signed, "doc_id long, content string, bands array<long>"
    )


def shared(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets; 1 if both are empty."""
    if len(left) > len(right):
        left, right = right, left
    if not len(right):
        return 1.0
    place = np.minimum(np.searchsorted(right, left), len(right) - 1)
    both = int((right[place] == left).sum())
    return both / (len(left) + len(right) - both)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = ((a.view(np.uint32), b.view(np.uint32)) for a, b in zip(left, right))
    return pd.Series([shared(a, b) for a, b in pairs], dtype=float)


def similar_within(sets: list[np.ndarray]) -> np.ndarray:
    """Pairs of places whose sorted sets are similar enough, by a matrix product.

    Only elements that two sets have count, a few thousand at a time.
    """
    sizes = np.array([len(x) for x in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    common = counts[column] > 1
    column, owner = number[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        both += has @ has.T
    total = sizes[:, None] + sizes[None, :] - both
    return np.argwhere(np.triu(both >= SIMILARITY * total, 1))


def _linked(block: pd.DataFrame) -> pd.DataFrame:
    pairs = similar_within(list(block["elements"]))
    ids, classes = block["doc_id"].to_numpy(), block["class"].to_numpy()
    pairs = pairs[classes[pairs[:, 0]] != classes[pairs[:, 1]]]
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id and ``class_id`` of every document: the least doc_id that links lead to.

    Documents with equal shingles are one class from the start, and only the first of them is
    compared. In each bucket of equal bands, all others are compared with the first document.
    Where that leaves more than one class in a bucket, all its documents are compared with each
    other, block by block, so that no link is lost that the bands show. Null texts are like empty
    ones; all texts without words are one class.
    """
    signed = stage(signatures(documents), "signatures")
    copies = signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    members = (
        signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id")
        .select("doc_id", F.explode("bands").alias("band"))
        .distinct()
    )
    several = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
    buckets = stage(members.join(several.where("n > 1"), "band"), "shared-bands")
    texts = possibly_in(documents.select("doc_id", "text"), F.col("doc_id"), buckets.select("doc_id"))
    sets = stage(
        _hashed(texts.where("possible")).mapInArrow(
            _as_elements, "doc_id long, elements array<int>"
        ),
        "candidate-elements",
    )
    left = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left"))
    first_links = stage(
        buckets.where("a < doc_id")
        .select("a", "doc_id")
        .distinct()
        .join(sets, "doc_id")
        .join(left, "a")
        .where(_similarity("left", "elements") >= SIMILARITY)
        .select("a", F.col("doc_id").alias("b")),
        "first-links",
    )
    classes = connected(first_links)
    placed = stage(
        buckets.join(classes, F.col("doc_id") == F.col("id"), "left").select(
            "band", "n", "doc_id", F.coalesce("root", "doc_id").alias("class")
        ),
        "bucket-classes",
    )
    # Copies of one text meet in many buckets; of buckets with the same members, one is enough.
    mixed = (
        placed.groupBy("band")
        .agg(
            F.min("class").alias("low"),
            F.max("class").alias("high"),
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("mark"),
        )
        .where("low < high")
        .groupBy("low", "high", "members", "mark")
        .agg(F.min("band").alias("band"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    more_links = (
        placed.join(mixed.select("band"), "band")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .join(sets, "doc_id")
        .select("band", "i", "j", "doc_id", "class", "elements")
        .groupBy("band", "i", "j")
        .applyInPandas(_linked, "a long, b long")
        .distinct()
    )
    classes = connected(first_links.union(more_links))
    return (
        signed.select("doc_id", "content")
        .join(copies, "content")
        .join(classes, F.col("first") == F.col("id"), "left")
        .select("doc_id", F.coalesce("root", "first").alias("class_id"))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The first document of every class, columns unchanged.

    A document is known by its doc_id: rows that repeat one stay or go together. Only the texts
    of documents that may have to go are shuffled.
    """
    classes = near_duplicate_classes(documents)
    removed = stage(classes.where("doc_id != class_id").select(F.col("doc_id").alias("id")), "near-copies")
    rows = possibly_in(packed(documents), F.col("row.doc_id"), removed)
    checked = rows.where("possible").join(removed, F.col("row.doc_id") == F.col("id"), "left_anti")
    return rows.where("NOT possible").union(checked).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, folder, "documents"))
