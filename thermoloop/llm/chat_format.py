r"""Conversations rendered as training text that can be read back without loss.

Each turn becomes ``<|im_start|>role\ntext<|im_end|>\n``. A text may itself
contain such marks, or those of other chat templates, which a model would take
for the end of a turn. So every rendered turn is parsed again, and a text that
does not come back as it was is escaped: a backslash goes behind the first
character of each control string, whether or not it has backslashes already.
Removing one restores the text. The whole conversation is then parsed and
compared with its source once more.

The loss mask is given as spans of code points that cover the assistant's texts.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"

#: Control strings of common chat templates, after their first character.
CONTROLS = r"/?s>|</?SYS>>|/?INST\]|\|[A-Za-z_]+\|>"
BARE = rf"[<\[](?:{CONTROLS})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROLS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROLS}))", "$1$2")


def safe_text(text: Column) -> Column:
    """The text as it is if a parser gets it back, else escaped."""
    read = F.when(~text.rlike(BARE), unescape(text))  # a bare control string ends the text early
    return F.when(read == text, text).otherwise(escape(text))


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    heads = F.length(F.lit(BEGIN))
    return F.transform(
        turns,
        lambda x: F.struct(
            F.url_decode(F.substring(F.substring_index(x, "\n", 1), heads + 1, F.length(x))).alias("role"),
            unescape(F.substring(x, F.instr(x, F.lit("\n")) + 1, F.length(x))).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``identical``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row a turn;
    other columns are ignored. Turns are ordered by ``turn`` (null first), then
    role and text; repeated rows are repeated turns. A null role or text counts
    as empty. Rows without ``conv_id`` are conversations of their own.
    ``loss_spans`` holds ``start`` (from 1) and ``length`` in code points, and
    ``identical`` tells that parsing gives back the source.
    """
    alone = F.when(F.isnull("conv_id"), F.xxhash64("turn", "role", "text")).alias("alone")
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", alone, "turn", role, text).repartition("conv_id", "alone")
    rows = rows.withColumn("head", F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n"))).withColumn("body", safe_text(F.col("text")))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id", "alone").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("until", F.sum(size).over(before))
    span = F.struct((F.col("until") - len(END) - F.length("body") + 1).alias("start"), F.length("body").alias("length"))
    whole = placed.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("until", "head", "body", "role", "text", span.alias("span")))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    spans = F.transform(F.filter("turns", lambda t: t["role"] == trained_role), lambda t: t["span"])
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    rendered = whole.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"), source.alias("source"))
    return rendered.select("conv_id", "formatted", "loss_spans", (parse(F.col("formatted")) == F.col("source")).alias("identical"))


def digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    texts = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    read = conversations.select("*", parse(F.col("formatted")).alias("turns"), F.array_join(texts, "").alias("loss_text"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
