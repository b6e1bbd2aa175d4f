"""Language-model scores: the probability of a text over all ways to cut it into subwords.

The vocabulary of an existing tokenizer gives the subwords, and the distinct words of the training
documents their probabilities. A word's lattice holds every cut into subwords, and the whole word
as one edge if it was seen in training; a forward recursion in log space sums them up. As no
subword crosses white space, a text's probability is the product of those of its words and of its
end, and each distinct word of the corpus is worked out once. Texts travel as bytes: splitting
bytes at white space and lowering their case touch ASCII characters only.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import read
from fleetlake.session import stage

WORD_START = "▁"
#: Words that make up at least this share of all words are scored where the texts are read. There
#: can't be more than 1 / COMMON of them.
COMMON = 2e-6
#: Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 500_000
SMOOTHING = 0.1


def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def vocabulary(path: str) -> list[str]:
    """The subwords by id; a single byte's is the text ``<0x..>``, and control tokens are empty."""
    model = _tokenizer(path)
    return [
        "" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i)
        for i in range(model.get_piece_size())
    ]


class Lattice:
    """All cuts of a word into subwords with given log probabilities.

    Any character can also be cut into its bytes.
    """

    def __init__(self, scores: dict[str, float]):
        of_byte = [f"<0x{byte:02X}>" for byte in range(256)]
        self.spelled = cache(lambda char: sum(scores[of_byte[byte]] for byte in char.encode()))
        self.subwords = ahocorasick.Automaton()
        for piece in scores.keys() - set(of_byte):
            self.subwords.add_word(piece, (len(piece), scores[piece]))
        self.subwords.make_automaton()

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all cuts."""
        text = WORD_START + word
        edges: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, (length, score) in self.subwords.iter(text):
            edges[end].append((end + 1 - length, score))
        forward = [0.0]
        for end, char in enumerate(text):
            total = forward[end] + self.spelled(char)
            for start, score in edges[end]:
                term = forward[start] + score
                most = max(total, term)
                total = most + math.log1p(math.exp(min(total, term) - most))
            forward.append(total)
        return forward[-1]


def with_whole(cuts: float, c: int, train: int, distinct: int) -> float:
    """Log probability of a word from that of its cuts and its count in training.

    The more distinct words the training tokens have, the more weight the cuts get (Witten-Bell),
    so that the probabilities of all words and of the end add up to one.
    """
    if not distinct:
        return cuts
    weight = math.log(distinct) + cuts
    most = max(weight, math.log(c)) if c else weight
    summed = math.exp(weight - most) + (math.exp(math.log(c) - most) if c else 0.0)
    return most + math.log(summed) - math.log(train + distinct)


def subword_counts(counts: DataFrame, path: str) -> dict[int, int]:
    """How often each subword occurs in the distinct training words (word, c), as the tokenizer
    cuts them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = _tokenizer(path), Counter()
        for batch in batches:
            for pieces in model.encode(batch.column("word").to_pylist(), num_threads=1):
                found.update(pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
            ["piece", "n"],
        )

    rows = counts.where("c > 0").select("word").mapInArrow(count, "piece int, n long")
    return {row["piece"]: row["n"] for row in rows.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def _scored(scores: dict[str, float], train: int, distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores)
        for batch in batches:
            found = [
                with_whole(lattice.log_probability(word), c, train, distinct)
                for word, c in zip(batch.column("word").to_pylist(), batch.column("c").to_pylist())
            ]
            logs = pa.array(found, pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, logs], [*batch.schema.names, "log_p"])

    return score


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in all texts (n) and in those to learn from (c), summed up in parts."""

    def rows() -> pa.RecordBatch:
        n = [*learned.values(), *other.values()]
        c = [*learned.values(), *[0] * len(other)]
        return pa.RecordBatch.from_arrays(
            [pa.array([*learned, *other], pa.binary()), pa.array(n, pa.int64()), pa.array(c, pa.int64())],
            ["word", "n", "c"],
        )

    learned, other = Counter(), Counter()
    for batch in batches:
        for text, learn in zip(batch.column("text").to_pylist(), batch.column("learn").to_pylist()):
            (learned if learn else other).update(_words(text))
            if len(learned) + len(other) > WORDS_AT_ONCE:
                yield rows()
                learned, other = Counter(), Counter()
    yield rows()


def _summed(common: dict[bytes, tuple[int, float, float]]):
    """For each text, a row without a word that sums up its common words, and a row for each of
    its other words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text in zip(*[batch.column(i).to_pylist() for i in range(2)]):
                rare, words, known, base, lattice = [], 0, 0, 0.0, 0.0
                for word, times in Counter(_words(text)).items():
                    found = common.get(word)
                    if found is None:
                        rare.append((word, times))
                        continue
                    words += times
                    known += times * found[0]
                    base += times * found[1]
                    lattice += times * found[2]
                rest = len(rare)
                columns = {
                    "doc_id": pa.array([document] * (rest + 1), pa.int64()),
                    "word": pa.array([None, *[word for word, _ in rare]], pa.binary()),
                    "words": pa.array([words, *[times for _, times in rare]], pa.int64()),
                    "known": pa.array([known] + [None] * rest, pa.int64()),
                    "base": pa.array([base] + [None] * rest, pa.float64()),
                    "lattice": pa.array([lattice] + [None] * rest, pa.float64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return add


def score_documents(documents: DataFrame, held_out: Column, tokenizer_path: str) -> DataFrame:
    """Score all documents by a model of those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, ``base_score`` (log10 probability
    by word counts with one added) and ``score`` (log10 probability by the subword lattice). A-Z
    are read as lower case. A null text is empty and scores as its end alone; rows that repeat a
    doc_id are scored together. Without training documents all subwords are equally likely.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(~held_out, F.lit(False)).alias("learn"),
    )
    counts = stage(
        texts.select("text", "learn")
        .mapInArrow(_counted, "word binary, n long, c long")
        .groupBy(F.col("word").cast("string").alias("word"))
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c")),
        "word-counts",
    )
    ends = texts.where("learn").count()
    total = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("c"),
        F.count_if(F.col("c") > 0).alias("known"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
    ).first()
    train, distinct = total["c"] + ends, total["known"] + (ends > 0)

    pieces, found = vocabulary(tokenizer_path), subword_counts(counts, tokenizer_path)
    whole = sum(found.values()) + SMOOTHING * len(pieces)
    scores = {
        piece: math.log((found.get(i, 0) + SMOOTHING) / whole) for i, piece in enumerate(pieces) if piece
    }
    end_score = math.log10(ends / (train + distinct)) if ends else 0.0
    scored = stage(
        counts.mapInArrow(_scored(scores, train, distinct), "word string, n long, c long, log_p double").select(
            F.col("word").cast("binary").alias("word"),
            "n",
            (F.col("c") > 0).cast("long").alias("known"),
            F.log10((F.col("c") + 1) / F.lit(float(train + distinct + 1))).alias("base"),
            (F.col("log_p") / math.log(10)).alias("lattice"),
        ),
        "word-scores",
    )
    # Common words meet their scores where the texts are read; only rare ones are shuffled.
    common = {
        bytes(row["word"]): (row["known"], row["base"], row["lattice"])
        for row in scored.where(F.col("n") >= COMMON * total["n"]).collect()
    }
    sums = stage(
        texts.select("doc_id", "text").mapInArrow(
            _summed(common),
            "doc_id long, word binary, words long, known long, base double, lattice double",
        ),
        "text-sums",
    )
    rare = scored.where(F.col("n") < COMMON * total["n"]).drop("n")
    far = (
        sums.where("word IS NOT NULL")
        .select("doc_id", "word", "words")
        .join(rare, "word")
        .select("doc_id", "words", *[(F.col("words") * F.col(c)).alias(c) for c in ("known", "base", "lattice")])
    )
    end = {
        "words": F.lit(1),
        "known": F.lit(int(ends > 0)),
        "base": F.lit(math.log10((ends + 1) / (train + distinct + 1))),
        "lattice": F.lit(end_score),
    }
    near = sums.where("word IS NULL").select("doc_id", *[(F.col(c) + end[c]).alias(c) for c in end])
    return (
        near.unionByName(far)
        .groupBy("doc_id")
        .agg(*[F.sum(c).alias(c) for c in end])
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("words").alias("n_tokens"),
            F.col("known").alias("n_known"),
            F.lit(train).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            F.col("lattice").alias("score"),
        )
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those whose doc_id has a CRC-32 of 2 modulo 7 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(read(spark, folder, "documents"), held_out, tokenizer)
