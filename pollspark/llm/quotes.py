"""Conversations from messages that quote each other.

Quoted lines are traced to the message that first wrote them; that message is
the one replied to. The replies then stand in order, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollspark.llm.expressions import let
from pollspark.llm.storage import stored

QUOTE = r"^[\s>]*>"
# Last words of the line that introduces a quote, by language.
INTRODUCTION = r"(?i)(wrote|writes|a écrit|schrieb|escribió)\s*:\s*$"


def level(line: Column) -> Column:
    """How deeply a line is quoted: the quote marks at its start."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def passage_hash(line: Column) -> Column:
    """Hash of what a line says, whatever its quote marks, case and spacing."""
    said = F.regexp_replace(line, r"^[\s>]*>", "")
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(said, r"\s+", " "))))


def own_text(text: Column) -> Column:
    """The text without quotes and the lines that introduce them."""
    def keep(lines: Column) -> Column:
        quoted = lambda x: F.coalesce(x.rlike(QUOTE), F.lit(False))
        return F.filter(lines, lambda x, i: ~quoted(x) & ~(
            x.rlike(INTRODUCTION) & quoted(F.get(lines, i + 1))))
    return F.btrim(F.array_join(let(F.split(text, "\n"), keep), "\n"), F.lit(" \t\r\n"))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", position: str = "turn",
                text: str = "text") -> DataFrame:
    """``messages`` with a struct column ``reply``: text (without quotes),
    parent (position of the message replied to), root (of the first message of
    its thread) and depth (replies between the two).

    The parent is the earlier message of the conversation that wrote most of
    the outermost quoted lines; of equals, the latest. A line that several
    messages wrote belongs to the first. A message that quotes nothing known
    begins a thread. Rows without conversation or position aren't linked, a
    null text stays null, and rows that repeat a position share their links. A
    column named ``reply`` is replaced.
    """
    lines = (messages.where(F.col(conversation).isNotNull() & F.col(position).isNotNull())
             .select(F.col(conversation).alias("c"), F.col(position).cast("long").alias("p"),
                     F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("line"))
             .select("c", "p", level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("hash"),
                     (F.btrim(F.regexp_replace("line", r"^[\s>]*", "")) != "").alias("says")).where("says"))
    written = lines.where("level = 0").groupBy("c", "hash").agg(F.min("p").alias("by"))
    votes = (lines.where("level > 0").join(written, ["c", "hash"]).where("by < p")
             .groupBy("c", "p", "level", "by").count())
    parents = votes.groupBy("c", "p").agg(
        F.max(F.struct(-F.col("level"), "count", "by"))["by"].alias("up"))

    # Every round doubles how far each message looks up its thread.
    links = stored(parents.select("c", "p", F.col("up").alias("parent"), "up", F.lit(1).alias("depth")), "replies")
    while True:
        above = links.select("c", F.col("p").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        if links.join(above, ["c", "up"], "left_semi").isEmpty():
            break
        links = stored(links.join(above, ["c", "up"], "left").select(
            "c", "p", "parent", F.coalesce("further", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")
    here = F.col(position).cast("long")
    found = links.select(F.struct("c", "p", "parent", "up", "depth").alias("_link"))
    return (messages.join(found, (F.col(conversation) == F.col("_link.c")) & (here == F.col("_link.p")), "left")
            .withColumn("reply", F.struct(
                own_text(F.col(text)).alias("text"), F.col("_link.parent").alias("parent"),
                F.coalesce("_link.up", here).alias("root"), F.coalesce("_link.depth", F.lit(0)).alias("depth")))
            .select(*[c for c in messages.columns if c != "reply"], "reply"))


def reply_order(linked: DataFrame, conversation: str = "conv_id", position: str = "turn") -> DataFrame:
    """Messages sorted thread by thread, each after the one it replies to."""
    return linked.orderBy(conversation, "reply.root", "reply.depth", position)
