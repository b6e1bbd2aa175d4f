"""Stretches of words that repeat with a short period, as broken generators leave them.

A run has period q and holds its period at least four times. With L the power of two in
[q, 2q), some block of L words that starts at a multiple of L/2 lies so early in the run that it
occurs again within it, and no occurrence comes sooner than q words later, or the run would have a
smaller period. So each block asks for its next occurrence in the window of L words after it: the
distance is the only candidate period there, and blocks one after the other with the same
distance, an arithmetic progression of occurrences, are parts of one run.

The occurrences of a block are one interval of the suffix array, and a wavelet tree over the
suffix array finds the next position in an interval. The work is that of sorting the suffixes,
near linear in the words of a text, whatever its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.rows import text_slices

#: A run is this many words long at least, and holds its period this many times.
SHORTEST, COPIES = 6, 4
#: Bytes of text whose suffixes are sorted together; a longer text is sorted alone.
SORTED_BYTES = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


class WaveletTree:
    """Non-negative numbers, bit by bit, to find the next larger number within an interval."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0)).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            is_zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above ``value`` in each interval [low, high), -1 where none is."""
        smaller = self._count_up_to(low, high, value)
        found = smaller < high - low
        result = np.full(len(low), -1, np.int64)
        result[found] = self._nth(low[found], high[found], smaller[found])
        return result

    def _count_up_to(self, low, high, value):
        count = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = (value >> bit) & 1 == 1
            count += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return count + high - low

    def _nth(self, low, high, n):
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = n >= high_zeros - low_zeros
            n = np.where(one, n - (high_zeros - low_zeros), n)
            value += one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return value


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``keys``, the place of the first equal one and their number."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    return np.repeat(first, sizes), np.repeat(sizes, sizes)


def _repeated_blocks(words: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray):
    """The suffix array of each text, one after the other, and the blocks that occur often enough.

    Suffixes are sorted by their first 1, 2, 4, ... words, and only those still equal to another
    one go on. Returns the array, and per block its position, length and interval in the array.
    """
    rank = np.empty(len(words), np.int64)
    keys = text * (words.max() + 1) + words
    order = np.argsort(keys, kind="stable")
    slots = np.arange(len(words))
    first, size = _groups(keys[order])
    suffixes, blocks, length = order.copy(), [], 1
    longest = (end - start).max()
    while True:
        rank[order] = slots[first]
        step = max(1, length // 2)
        # Even the shortest run with such a period has room for this many occurrences.
        needed = max(2, (SHORTEST - length + 1) // length)
        asks = (size >= needed) & ((order - start[order]) % step == 0) & (order + length <= end[order])
        at = order[asks]
        blocks.append((at, np.full(len(at), length), rank[at], rank[at] + size[asks]))
        equal = size > 1
        order, slots = order[equal], slots[equal]
        if not len(order) or length * COPIES >= longest:
            break
        after = order + length
        inside = after < end[order]
        following = np.where(inside, rank[np.where(inside, after, 0)], -1)
        keys = rank[order] * (len(words) + 1) + following + 1
        sort = np.argsort(keys, kind="stable")
        order = order[sort]
        suffixes[slots] = order
        first, size = _groups(keys[sort])
        length *= 2
    return suffixes, *(np.concatenate(column) for column in zip(*blocks))


def _equal_words(words, at, period, direction, limit) -> np.ndarray:
    """How many words from ``at`` on, in a direction, equal the one a period later."""
    count, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(going):
        steps = count[going, None] + np.arange(width)
        place = at[going, None] + direction * steps
        inside = steps < limit[going, None]
        place = np.where(inside, place, 0)
        later = np.where(inside, place + period[going, None], 0)
        same = inside & (words[place] == words[later])
        full = same.all(axis=1)
        count[going] += np.where(full, width, np.argmin(same, axis=1))
        going, width = going[full], min(2 * width, 1024)
    return count


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of some texts, given as numbered words: rows of text, start, length, period.

    ``offsets`` bounds the texts in ``words``. A run is a longest possible stretch with its
    smallest period; ordered by text, start and period.
    """
    if not len(words):
        return np.empty((0, 4), np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start, end = offsets[text], offsets[text + 1]
    suffixes, at, length, low, high = _repeated_blocks(words.astype(np.int64), text, start, end)
    tree = WaveletTree(suffixes - start[suffixes])
    period = tree.successor(low, high, at - start[at]) - (at - start[at])
    # Longer and shorter distances belong to blocks of another length.
    near = (2 * period > length) & (period <= length)
    at, length, period = at[near], length[near], period[near]

    sort = np.lexsort((at, period))
    at, length, period = at[sort], length[sort], period[sort]
    ends = at + length
    starts_run = np.ones(len(at), bool)
    starts_run[1:] = (
        (period[1:] != period[:-1]) | (at[1:] > ends[:-1]) | (text[at[1:]] != text[at[:-1]])
    )
    last = np.append(np.flatnonzero(starts_run)[1:], len(at)) - 1 if len(at) else np.empty(0, int)
    at, period, ends = at[starts_run], period[starts_run], ends[last]
    before = _equal_words(words, at - 1, period, -1, at - start[at])
    behind = _equal_words(words, ends, period, 1, end[at] - period - ends)
    begin = at - before
    length = ends + behind + period - begin
    enough = length >= np.maximum(SHORTEST, COPIES * period)
    runs = np.stack([text[begin], begin - start[begin], period, length], axis=1)[enough]
    return np.unique(runs, axis=0)[:, [0, 1, 3, 2]]


def _mark(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``n_words``, ``runs`` and ``collapsed``, the text without its repeats.

    A run is a longest stretch of words with its smallest period that holds it four times and has
    six words or more; ``runs`` has start (word number from 0), length and period, by start and
    then period. ``collapsed`` keeps the first period of each run and what no run covers, with
    single spaces between words. A null or blank text has no words, no runs and is left empty;
    repeated rows stay, other columns are dropped. A document of any length is read whole.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SORTED_BYTES):
            split = pc.ascii_split_whitespace(batch.column("text"))
            words = split.flatten()
            filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
            edges = split.offsets.to_numpy() - split.offsets[0].as_py()
            offsets = np.concatenate([[0], np.cumsum(filled)])[edges]
            words = words.filter(pa.array(filled))
            codes = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(codes, offsets)
            text, start, length, period = runs.T
            begin = offsets[text] + start
            kept = ~_mark(begin + period, begin + length, len(words))
            kept_offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
            collapsed = pc.binary_join(
                pa.LargeListArray.from_arrays(kept_offsets, words.filter(pa.array(kept))), " "
            )
            per_text = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
            run = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"]
            )
            runs = pa.ListArray.from_arrays(per_text, run)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), runs, collapsed],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search, f"doc_id long, n_words long, runs {RUNS}, collapsed string"
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """One line per document on its runs: their number, the longest one, and digests to compare.

    The longest run comes as start, length, period and ``exponent_milli``, a thousand times how
    often it holds its period (null without a run; of equal lengths, the first start). Digests
    are of the list of all runs and of the collapsed text.
    """
    lines = F.transform(
        "runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    )
    longest = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(best.length >= run.length, best).otherwise(run),
    )
    found = periodic_runs(documents).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
