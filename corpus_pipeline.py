"""From raw documents to training tokens: each stage takes the documents that
the stage before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollspark.llm.mixing import mix_sources, training_order
from pollspark.llm.quality import quality_rules
from pollspark.llm.queries import read, tokenizer_file
from pollspark.llm.repeats import remove_repeats
from pollspark.llm.similar_sets import without_near_duplicates
from pollspark.llm.storage import stored
from pollspark.llm.subwords import encode_texts


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules(docs).where("quality.kept").drop("quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages found elsewhere; other texts stay as they are."""
    cut = F.col("repeats.n_removed") > 0
    text = F.when(cut, F.col("repeats.kept")).otherwise(F.col("text"))
    return (remove_repeats(docs).withColumn("text", text)
            .withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks."""
    return training_order(mix_sources(docs)).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer_file()).select(
        "doc_id", "lang", "source", F.col("tokens.ids").alias("ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages on the documents table of a folder."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
