"""Token counts: totals by source, language and tokenizer that follow changes to the documents.

The store under a folder only ever grows. A batch of changes adds signed entries: a document that
comes in counts up, one that goes counts down, and a revised one does both. The totals are sums
of the entries, so each batch adds its own small rollup and nothing is counted again. A batch is
committed by one last row in the table of commits. One that failed on the way is not seen by
readers and can be sent again; one that was committed before changes nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import read
from fleetlake.session import scratch_dir, stage

#: How the vocabulary's text is split before its merges apply.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROLLUP = ["source", "lang", "tokenizer"]


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-pair tokenizer from a file of ranks, named after the file and its content."""
    with open(path, "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    name = f"{os.path.basename(path)}@{hashlib.sha256(content).hexdigest()[:12]}"
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def with_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, source, lang, ``tokenizer`` and ``tokens`` of each document; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            tokens = [len(tokenizer.encode_ordinary(t or "")) for t in batch.column("text").to_pylist()]
            kept = [batch.column(name) for name in ("doc_id", "source", "lang")]
            names = pa.array([tokenizer.name] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*kept, names, pa.array(tokens, pa.int64())],
                ["doc_id", "source", "lang", "tokenizer", "tokens"],
            )

    return documents.select("doc_id", "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokenizer string, tokens long"
    )


class TokenStore:
    """Token counts of a changing set of documents, kept under one shared folder."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self.spark, self.folder, self.tokenizer_path = spark, folder, tokenizer_path

    def commits(self) -> dict[str, str]:
        """The folder of each committed batch."""
        try:
            rows = self.spark.read.parquet(f"{self.folder}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {row["batch"]: row["written"] for row in sorted(rows, key=lambda r: r["written"])}

    def _read(self, part: str) -> DataFrame | None:
        written = [f"{path}/{part}" for path in self.commits().values()]
        return self.spark.read.parquet(*written) if written else None

    def apply(self, batch: str, documents: DataFrame | None = None, deleted: DataFrame | None = None):
        """Commit a batch: ``documents`` come in or replace their earlier version, and the
        doc_ids of ``deleted`` go. Deleting an unknown document changes nothing; rows that repeat
        a doc_id within a batch count as one document, with the first of them in order."""
        if batch in self.commits():
            return
        path = f"{self.folder}/batches/{uuid.uuid4().hex}"
        entries, gone = self._read("entries"), deleted and deleted.select("doc_id")
        added = None
        if documents is not None:
            added = with_tokens(documents, self.tokenizer_path)
            added = added.withColumn("documents", F.lit(1).cast("long"))
            columns = added.columns
            added = (
                added.groupBy("doc_id")
                .agg(F.min(F.struct(*columns[1:])).alias("row"))
                .select("doc_id", "row.*")
            )
            added.write.parquet(f"{path}/added")
            added = self.spark.read.parquet(f"{path}/added")
            ids = added.select("doc_id")
            gone = ids if gone is None else gone.union(ids)
        changes = added
        if entries is not None and gone is not None:
            current = (
                entries.join(gone.distinct(), "doc_id", "left_semi")
                .groupBy("doc_id", *ROLLUP)
                .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
                .where("documents != 0 OR tokens != 0")
            )
            undone = current.withColumn("tokens", -F.col("tokens")).withColumn(
                "documents", -F.col("documents")
            )
            changes = undone if added is None else added.unionByName(undone)
        if changes is None:
            return
        changes.write.parquet(f"{path}/entries")
        self.spark.read.parquet(f"{path}/entries").groupBy(*ROLLUP).agg(
            F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents")
        ).write.parquet(f"{path}/totals")
        self.spark.createDataFrame([(batch, path)], "batch string, written string").coalesce(
            1
        ).write.mode("append").parquet(f"{self.folder}/commits")

    def totals(self) -> DataFrame:
        """Tokens and documents by source, language and tokenizer, over all committed batches."""
        return (
            self._read("totals")
            .groupBy(*ROLLUP)
            .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
            .where("documents != 0")
        )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by source and language of all documents.

    All documents come in as one batch. A second one takes those that are labelled toxic out, as
    for a review, and a third one brings them back in.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = TokenStore(spark, scratch_dir(spark, "token-counts"), tokenizer)
    documents = read(spark, folder, "documents")
    toxic = read(spark, folder, "labels").where("toxic = 1").select("doc_id").distinct()
    toxic = stage(toxic, "toxic-documents")
    store.apply("load", documents=documents)
    store.apply("takedown", deleted=toxic)
    store.apply("return", documents=documents.join(toxic, "doc_id", "left_semi"))
    return store.totals()
