"""Chat formatting: each dialogue rendered from the perspective of each of its participants.

From a participant's perspective, that speaker is the assistant, whose words are trained on, and
all others are users with their names. System messages set the scene in every perspective; they
have none of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import ranked, read

START, END = "<|im_start|>", "<|im_end|>\n"
#: Messages in one row. A row can't hold a dialogue of any length, so a longer one goes on in the next.
PART = 1024


def escaped(text: Column) -> Column:
    r"""The text with a backslash more in each thing that reads like a mark: ``<\|im_end|>``.

    So what someone writes never opens or closes a turn. Taking one backslash out of every
    ``<\...\|im_`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<\\$1|im_")


def escaped_name(name: Column) -> Column:
    r"""A name for the head of a turn, which ends with its line: line breaks become ``\n`` and ``\r``."""
    for found, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        name = F.replace(name, F.lit(found), F.lit(written))
    return escaped(name)


def perspectives(messages: DataFrame) -> DataFrame:
    """Render conv_id, turn, role and text once for each participant of each conversation.

    Returns conv_id, ``speaker``, ``part`` (from 0), ``text`` and ``trained``: the character
    spans (start, end) of the text that the speaker said, with the end mark. A dialogue of up to
    PART messages is one text; the parts of a longer one, joined in order, are its text. Marks
    inside messages and names are escaped (:func:`escaped`). Messages stand in
    the order of turn (null last), role and text hash. Rows that repeat a message count once. A
    null role is a participant called ``unknown``, and a null text is an empty message. A
    conversation of system messages alone has no participant and gives no row.
    """
    said = messages.select(
        "conv_id",
        F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    speakers = said.where("role != 'system'").select("conv_id", F.col("role").alias("speaker"))
    parts = (
        ranked(
            said.withColumn("tie", F.pmod(F.xxhash64("text"), F.lit(1024))),
            "conv_id",
            ["turn", "role", "tie"],
            ["text"],
        )
        .groupBy("conv_id", F.floor(F.col("rank") / PART).cast("int").alias("part"))
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "rank",
                        "role",
                        escaped_name(F.col("role")).alias("name"),
                        escaped(F.col("text")).alias("text"),
                    )
                )
            ).alias("messages")
        )
    )
    pieces = F.expr(
        f"""transform(messages, m -> struct(
            concat('{START}', CASE m.role WHEN speaker THEN 'assistant' WHEN 'system' THEN 'system'
                   ELSE concat('user name=', m.name) END, '\\n') AS head,
            concat(m.text, '{END}') AS body,
            m.role = speaker AS trained))"""
    )
    ends = F.expr(
        """transform(pieces, (p, i) ->
            aggregate(slice(pieces, 1, i + 1), 0L, (n, q) -> n + length(q.head) + length(q.body)))"""
    )
    trained = F.expr(
        """transform(filter(arrays_zip(pieces, ends), x -> x.pieces.trained),
            x -> struct(x.ends - length(x.pieces.body) AS start, x.ends AS end))"""
    )
    return (
        parts.join(speakers.distinct(), "conv_id")
        .withColumn("pieces", pieces)
        .withColumn("ends", ends)
        .select(
            "conv_id",
            "speaker",
            "part",
            F.expr("array_join(transform(pieces, p -> concat(p.head, p.body)), '')").alias("text"),
            trained.alias("trained"),
        )
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return perspectives(read(spark, folder, "conversations"))
