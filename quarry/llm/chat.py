"""Chat transcripts for training, without the snapshots of growing talks.

Chat logs often hold a conversation once per reply: each record repeats all
turns so far and adds some. Every turn gets a hash of the conversation up to
it. A conversation whose last hash occurs before the end of another one is a
snapshot of that one and goes; of equal conversations the first stays. The
others are rendered with turn markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.sources.tables import read_table

#: Turn numbers per part. A longer conversation is hashed and rendered in
#: parts, so that none has to fit in one task.
PART_TURNS = 1000
TURN_START, TURN_BREAK, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Hash and length of each conversation up to each of its turns.

    Returns ``conv_id``, ``part``, ``turn``, ``n`` (turns so far) and ``h1``,
    ``h2`` (their combined hash). A turn's hash covers its number, role and
    text; combining is by exclusive or, which lets parts of a conversation be
    summed up apart from each other. Turns of equal number count together.
    """
    content = [F.col("turn"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turns = conversations.select(
        "conv_id", "turn", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part"),
        F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2"),
    ).distinct()
    turns = stored(turns, "chat-turns")
    totals = [F.count("*").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")]
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*totals).select(
        "conv_id", "part", *[F.coalesce(f(c).over(before), F.lit(0)).alias(f"{c}0") for f, c in ((F.sum, "n"), (F.bit_xor, "h1"), (F.bit_xor, "h2"))]
    )
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = turns.select("conv_id", "part", "turn", F.count("*").over(inside).alias("n"), F.bit_xor("h1").over(inside).alias("h1"), F.bit_xor("h2").over(inside).alias("h2"))
    return running.join(parts, ["conv_id", "part"]).select(
        "conv_id", "part", "turn", (F.col("n") + F.col("n0")).alias("n"),
        F.col("h1").bitwiseXOR(F.col("h10")).alias("h1"), F.col("h2").bitwiseXOR(F.col("h20")).alias("h2"),
    )


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_equal`` of the conversations that stay."""
    prefixes = stored(turn_prefixes(conversations), "chat-prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("last")).select("conv_id", "last.*")
    first = whole.groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    shorter = prefixes.join(whole.select("conv_id", F.col("n").alias("n_turns")), "conv_id").where("n < n_turns").select("n", "h1", "h2").distinct()
    return first.join(shorter, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_equal")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Renders the conversations that are no snapshot of a longer one.

    Returns a row per conversation and part of it (one part for up to 1000
    turn numbers): ``conv_id``, ``part`` (from 0), ``n_turns`` (of the whole
    conversation), ``n_equal`` (equal conversations it stands for) and
    ``text``. The parts' texts in order are the transcript.

    A repeated row counts once. Turns of equal number follow by role and text;
    null turn numbers come first. A null role is rendered as ``unknown``, a
    null text as empty. ``<|`` in a message becomes ``< |``, so that no message
    can open a turn. Rows without a ``conv_id`` belong to no conversation and
    are left out. Other columns are ignored.
    """
    own = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    kept = longest_conversations(own)
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS)
    parts = own.select("conv_id", part.alias("part")).distinct().join(kept, "conv_id")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("part")) - 1
    turns = own.withColumn("part", part).join(parts.withColumn("number", number), ["conv_id", "part"])
    said = F.sort_array(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    safe = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    render = lambda t: F.concat(F.lit(TURN_START), safe(t["role"]), F.lit(TURN_BREAK), safe(t["text"]), F.lit(TURN_END))
    return turns.groupBy("conv_id", "part", "number", "n_turns", "n_equal").agg(said.alias("said")).select(
        "conv_id", F.col("number").alias("part"), "n_turns", "n_equal", F.array_join(F.transform("said", render), "").alias("text")
    )


def chat_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts of all logged conversations, snapshots collapsed."""
    return format_chats(read_table(spark, base_dir, "conversations"))
