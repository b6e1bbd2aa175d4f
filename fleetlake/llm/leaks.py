"""Benchmark decontamination: find documents that hold copies of benchmark items.

The Smith-Waterman algorithm aligns an item with a passage word by word, which scores copies with
replaced, added or missing words as well as exact ones. It runs wherever a passage holds enough of
an item's words to reach the score of a copy, so no copy is missed however it was edited.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import packed, read
from fleetlake.session import stage

#: Share of an item's best possible score from which on a passage counts as a copy of it.
LEAK_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: So many of an item's rare words make a passage worth aligning. More of them rule out more
#: passages, but then commoner words have to be looked up too.
SHARED_WORDS = 6
#: Items that are searched for at once; their index has to fit into a Python worker.
ITEMS_AT_ONCE = 20_000
#: Passages that are aligned at once.
PASSAGES_AT_ONCE = 512

_WORD = re.compile(r"\w+")


def normal(text: str | None) -> list[str]:
    """The words of a text in lower case without punctuation."""
    return _WORD.findall((text or "").lower())


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of two word sequences: its score and where it first ends in the passage.

    Further axes hold further pairs. Padding that matches nothing does not change the result.
    """
    best = end = np.zeros(items.shape[1:], np.int32)
    above = np.zeros((len(items) + 1, *items.shape[1:]), np.int32)
    steps = np.arange(len(items) + 1, dtype=np.int32).reshape(-1, *[1] * (items.ndim - 1)) * -GAP
    fit = np.array([MISMATCH, MATCH], np.int32)
    for place, word in enumerate(passages, 1):
        row = np.zeros_like(above)
        np.maximum(above[:-1] + fit[(items == word).view(np.int8)], above[1:] + GAP, out=row[1:])
        np.maximum(row, 0, out=row)
        # A gap in the passage carries a score on along the row at GAP a word.
        row += steps
        above = np.maximum.accumulate(row, axis=0) - steps
        top = above.max(axis=0)
        end = np.where(top > best, place, end)
        best = np.maximum(top, best)
    return best, end


class ItemIndex:
    """Finds the passages of a text that may hold a copy of an item.

    A copy that reaches LEAK_SCORE keeps at least that share of the item's words. Whichever words
    are looked up, it can lack only the remaining share of them, so looking up that many and
    SHARED_WORDS more leaves at least SHARED_WORDS to be found. The words that the fewest items
    hold are taken. What a copy adds costs score too, which bounds its length by ``reach``.
    """

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.ids = [item for item, _ in items]
        holders = Counter(word for _, words in items for word in set(words))
        self.numbers = {word: number for number, word in enumerate(holders)}
        self.words = [np.array([self.numbers[w] for w in words], np.int32) for _, words in items]
        lengths = np.array([len(words) for _, words in items], np.int64)
        kept = np.ceil(LEAK_SCORE * lengths).astype(np.int64)
        self.needed = np.minimum(SHARED_WORDS, kept)
        self.reach = lengths + np.floor(MATCH * (lengths - LEAK_SCORE * lengths)).astype(np.int64)
        entries = []
        for item, (_, words) in enumerate(items):
            left = lengths[item] - kept[item] + self.needed[item]
            for word, times in sorted(
                Counter(words).items(), key=lambda w: (holders[w[0]], -len(w[0]), w[0])
            ):
                if left <= 0:
                    break
                entries.append((self.numbers[word], item, times))
                left -= times
        word, self.item, self.times = np.array(sorted(entries), np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(word, np.arange(len(holders) + 1))

    def passages(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of the passages to align, in a text of word numbers.

        Passages are two steps of ``reach`` words long and start at each step, so that every copy
        lies in one of them as a whole.
        """
        places = np.flatnonzero(text >= 0)
        first = self.first[text[places]]
        count = self.first[text[places] + 1] - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        enough = np.bincount(item, minlength=len(self.ids)) >= self.needed
        kept = np.flatnonzero(enough[item])
        entry, item, place = entry[kept], item[kept], np.repeat(places, count)[kept]
        width = len(text) + 1
        cells, found = np.unique(entry * width + place // self.reach[item], return_counts=True)
        entry, step = np.divmod(cells, width)
        times = self.times[entry]
        shared = np.minimum(found, times)
        spots, spot = np.unique(self.item[entry] * width + step, return_inverse=True)
        both = np.bincount(spot, shared, len(spots))
        both[:-1] += np.where(np.diff(spots) == 1, both[1:], 0)
        # Words in both steps of a passage count no more often than the item has them.
        twice = np.flatnonzero(np.diff(cells) == 1)
        over = shared[twice] + shared[twice + 1] - np.minimum(found[twice] + found[twice + 1], times[twice])
        both -= np.bincount(spot[twice], over, len(spots))
        item, step = np.divmod(spots, width)
        chosen = both >= self.needed[item]
        item, start = item[chosen], (step * self.reach[item])[chosen]
        return zip(item.tolist(), start.tolist(), (start + 2 * self.reach[item]).tolist())


def _stacked(rows: list[np.ndarray], padding: int) -> np.ndarray:
    """The rows as columns of one array, filled up at the end."""
    stack = np.full((max(map(len, rows)), len(rows)), padding, np.int32)
    for number, row in enumerate(rows):
        stack[: len(row), number] = row
    return stack


def _leaks(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = []
            for document, text in zip(*[batch.column(i).to_pylist() for i in range(2)]):
                words = np.array([index.numbers.get(word, -1) for word in normal(text)], np.int32)
                for item, start, end in index.passages(words):
                    spots.append((document, item, start, words[start:end]))
            spots.sort(key=lambda spot: len(index.words[spot[1]]))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for i in range(0, len(spots), PASSAGES_AT_ONCE):
                some = spots[i : i + PASSAGES_AT_ONCE]
                scores, ends = align(
                    _stacked([index.words[item] for _, item, _, _ in some], -2),
                    _stacked([passage for _, _, _, passage in some], -1),
                )
                for (document, item, start, _), top, end in zip(some, scores.tolist(), ends.tolist()):
                    score = top / (MATCH * len(index.words[item]))
                    if score >= LEAK_SCORE:
                        found = (score, -(start + end))
                        best[document, item] = max(found, best.get((document, item), found))
            rows = [(doc, index.ids[item], score, -end) for (doc, item), (score, end) in best.items()]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)],
                ["doc_id", "item_id", "score", "end_word"],
            )

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds a copy of the item.

    ``score`` is the alignment's share of the best possible score and ``end_word`` the number of
    the word in the document that the first of the best copies ends with. Items are taken in blocks of
    ITEMS_AT_ONCE, each of which is searched for in all documents. Items and documents without
    words match nothing.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    texts, found = documents.select("doc_id", "text"), []
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        block = [(row["item_id"], normal(row["text"])) for row in rows]
        index = ItemIndex([(item, words) for item, words in block if words])
        found.append(
            texts.mapInArrow(
                _leaks(index), "doc_id long, item_id long, score double, end_word long"
            )
        )
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, columns unchanged."""
    leaked = stage(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked-documents")
    return (
        packed(documents)
        .join(leaked, F.col("row.doc_id") == F.col("doc_id"), "left_anti")
        .select("row.*")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with that item and the score."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
