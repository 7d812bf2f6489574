"""Expand conversations into ChatML training examples, one per assistant reply.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Text is escaped by inserting a backslash after any ``<`` followed by zero or more backslashes and
``|``. This prevents special token injection and is exactly reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape every sequence that looks like the start of a special token."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def expand_replies(
    turns: DataFrame,
    *,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
) -> DataFrame:
    """Build one training example per reply from rows of conv_id, turn, role and text.

    The result has conv_id, example (zero-based), text (all earlier turns, then the reply),
    loss_start, loss_length, is_last and is_long. The loss mask uses zero-based code point offsets
    and covers only the reply text. With ``keep_unanswered``, a conversation that does not end in a
    reply gets a final example containing the full transcript and an empty mask.

    Each conversation is aggregated once, into a transcript no longer than its last example. Output
    size is quadratic in conversation length, so conversations with more than ``examples_per_task``
    examples are flagged is_long and split across tasks.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), then role and
    text. Duplicate rows are kept, rows with a null conv_id form one conversation, and other columns
    are ignored. Nothing is truncated, and empty input produces no examples.
    """
    transcripts = _build_transcripts(turns, reply_role, keep_unanswered)
    count = col("n_examples")
    transcripts = transcripts.withColumn("n_examples", size("targets"))
    short_transcripts = transcripts.filter(count <= examples_per_task).withColumns(
        {"is_long": lit(False), "first": lit(0)}
    )
    long_transcript_chunks = (
        transcripts.filter(count > examples_per_task)
        .withColumn("is_long", lit(True))
        .withColumn(
            "first", explode(sequence(lit(0), count - 1, lit(examples_per_task)))
        )
        .withColumn("targets", F.slice("targets", col("first") + 1, examples_per_task))
        .withColumn("transcript", left("transcript", element_at("targets", -1)["end"]))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, "conv_id", "first"
        )
    )
    return (
        short_transcripts.unionByName(long_transcript_chunks)
        .select("*", posexplode("targets").alias("place", "target"))
        .selectExpr(
            "conv_id",
            "first + place AS example",
            "left(transcript, target.end) AS text",
            "target.loss_start",
            "target.loss_length",
            "first + place = n_examples - 1 AS is_last",
            "is_long",
        )
    )


def _build_transcripts(
    turns: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's full ``transcript``, with an end offset and mask per example."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    cleaned_turns = turns.select("conv_id", "turn", role, text)
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    body = escape(col("text"))
    is_reply = col("role") == reply_role
    block = concat(lit(TURN_START), url_encode("role"), lit("\n"), body, lit(TURN_END))
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last = lead("role").over(turn_window).isNull()
    turns_with_offsets = cleaned_turns.withColumns(
        {
            "end": F.sum(length(block)).over(cumulative_window).cast("int"),
            "is_target": is_reply | (is_last & lit(keep_unanswered)),
            "loss_length": when(is_reply, length(body)).otherwise(0),
        }
    )
    loss_start = col("end") - len(TURN_END) - col("loss_length")
    target = struct("end", loss_start.alias("loss_start"), "loss_length")
    blocks = sort_array(collect_list(struct("end", block.alias("block"))))
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(blocks["block"], "").alias("transcript"),
        sort_array(collect_list(when(col("is_target"), target))).alias("targets"),
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of (role, text) structs."""
    blocks = split(text, re.escape(TURN_END))

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        return struct(
            url_decode(substr(header, lit(len(TURN_START) + 1))).alias("role"),
            unescape(substr(block, length(header) + 2)).alias("text"),
        )

    return transform(F.slice(blocks, 1, size(blocks) - 1), parse_block)


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that nothing was lost or injected.

    n_turns and turns_sha256 cover the turns of the last example, each serialized as role, newline,
    text and newline. loss_chars and loss_sha256 cover the unescaped text of all loss masks, in
    order. formatted_chars is the total length of the examples, and n_examples is their count.
    """
    # Aggregate short conversations separately so they stay in the task that expanded them.
    return _digest_examples(examples.filter("NOT is_long")).union(
        _digest_examples(examples.filter("is_long"))
    )


def _digest_examples(examples: DataFrame) -> DataFrame:
    """Reduce each example to its reply and summary values before aggregating by conversation."""
    turns = parse_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = unescape(substr("text", col("loss_start") + 1, "loss_length"))
    summaries = examples.withColumn("lines", when(col("is_last"), lines)).select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        struct("example", loss_text.alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    conversations = summaries.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
