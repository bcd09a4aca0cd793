"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollspark.llm.languages import identify, learn
from pollspark.llm.main_text import extract_main_text, learn_weights
from pollspark.llm.mixing import mix_sources
from pollspark.llm.nearest import nearest_neighbours
from pollspark.llm.quality import quality_rules
from pollspark.llm.repeats import remove_repeats
from pollspark.llm.sharding import shard_rows
from pollspark.llm.similar_sets import near_duplicates
from pollspark.llm.subwords import encode_texts
from pollspark.llm.url_filter import url_filter


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    q = "quality"
    return quality_rules(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", f"{q}.n_words", f"{q}.word_chars", f"{q}.n_symbols", f"{q}.n_dup_lines",
        f"{q}.n_repeat_words",
        ((F.col("quality.n_words") < 10)
         | (100 * F.col("quality.n_repeat_words") > 20 * F.col("quality.n_words"))).alias("base_failed"),
        f"{q}.kept", f"{q}.failed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a training run takes from every document, in training order."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return (mix_sources(docs)
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken",
                    F.get("mix.positions", 0).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    return url_filter(read(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "url_check.host", "url_check.path", "url_check.rule", "url_check.verdict",
        "url_check.pattern")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once."""
    return (remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "repeats.n_words", "repeats.n_removed",
                    F.sha2("repeats.kept", 256).alias("kept_sha256")))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def tokenizer_file(folder: str | None = None) -> str:
    """The SentencePiece model in a folder, by default the one named by the
    environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and of their decoding."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file(tokenizers)).select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens.ids", ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("tokens.ends", F.size("tokens.ends") - 1), F.lit(0)).alias("n_bytes"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn(docs.where(~held_out))
    return (identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score",
                    F.size("language.spans").alias("n_spans")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, and its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "place.shard",
                                   "place.slot", "place.grown_shard")
