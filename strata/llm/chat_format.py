"""Chat transcripts as training text, with a loss mask.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``parts``: an array
of typed content parts. Text goes into the transcript; images, audio and
documents leave a placeholder in their place, a reference in the list of
attachments, and the number of tokens that they expand to.

Turns are marked by control strings that begin with ``<|``. Inside texts and
roles that sign is escaped, so nothing written by a user reads as a marker and
every text can be had back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,uri:string,units:double>>"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens that a unit expands to: an image tile, a second of audio, a page.
TOKENS = {"image": 256, "audio": 25, "document": 600}


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The parts of a message that is all text; a null text is empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), none.alias("uri"), none.alias("units"))).cast(PARTS)


def visit(part: Column) -> Column:
    """What a part leaves in the transcript: its text, or a placeholder of its kind."""
    return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escaped(F.coalesce(part["kind"], F.lit("unknown"))), F.lit("|>")))


def attachments(parts: Column) -> Column:
    """References to the parts that are not text, in order, with their expanded token counts."""
    rate = F.create_map(*[F.lit(x) for pair in TOKENS.items() for x in pair])
    return F.transform(F.filter(parts, lambda p: p["kind"].isNull() | (p["kind"] != "text")), lambda p: F.struct(
        p["kind"].alias("kind"), p["uri"].alias("uri"),
        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.coalesce(rate[p["kind"]], F.lit(1))).alias("tokens")))


def format_chats(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss, attachments.

    ``loss`` lists (start, length) in code points of ``formatted``: what the
    role ``learned`` says, markers excluded. Turns are in order of ``turn``, equal ones by
    role and text. Null roles and parts are empty; rows of a null conversation
    form one of their own. A conversation is one row of the result, so it must fit in memory.
    """
    body = F.concat_ws("", F.transform("parts", visit))
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), body.alias("body"),
                            attachments(F.coalesce("parts", F.array().cast(PARTS))).alias("attached"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = (turns.withColumn("piece", F.concat(head, "body", F.lit(END)))
              .withColumn("place", F.row_number().over(order))
              .withColumn("start", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("body") - len(END)))
    mask = F.when(F.col("role") == learned, F.struct("start", F.length("body").cast("long").alias("length")))
    return (placed.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "piece", "attached"))).alias("all"),
                 F.array_sort(F.collect_list(mask)).alias("loss"))
            .select("conv_id", "n_turns", F.concat_ws("", "all.piece").alias("formatted"), "loss", F.flatten("all.attached").alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as structs of role and text."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>", -1), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>", -1)))
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, SAYS, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads the turns and
    the text under the loss mask back from the transcripts, as lengths and digests."""
    formatted = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.concat_ws("", F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))))
    return (formatted.select("conv_id", "n_turns", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
