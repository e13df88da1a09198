"""Jobs of (spark, data folder) that apply the text operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decision_lists
from adlens.llm.decontamination import benchmark_overlap
from adlens.llm.importance_resampling import resample
from adlens.llm.interpolated_lm import score_texts
from adlens.llm.line_dedup import repeated_lines
from adlens.llm.minhash import near_duplicates
from adlens.llm.packing import pack, token_pieces
from adlens.llm.recompression import remove_long_repeats
from adlens.llm.sentencepiece_codec import encode_texts
from adlens.llm.sparse_suffixes import repeated_text
from adlens.llm.url_rules import Rule, judge_urls
from adlens.session import read_table, shared_root


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of 50 words or more that occur more than once, and where."""
    docs = read_table(spark, data_dir, "documents")
    found = repeated_text(docs, "doc_id", "text", size=50).filter("n_removed > 0")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "passages")


def long_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document without the 35-word windows that occur more than once."""
    docs = read_table(spark, data_dir, "documents")
    return remove_long_repeats(docs, "doc_id", "text", size=35).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, "doc_id", "text", held_out).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document whose 5-word shingles overlap by 85 % with others; the first of each is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", percent=85)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of their ids."""
    found = benchmark_overlap(
        read_table(spark, data_dir, "documents"), "doc_id", "text", read_table(spark, data_dir, "benchmark"), "item_id", "text"
    )
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


PAGE_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)
# Hosts whose names give away what they sell.
BLOCKED_HOSTS = ("*spam**", "*cheap-**", "*casino**", "*-pills**", "*adult**", "*-bets**", "ads-**", "*.ads-**")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, "page_id", "url", PAGE_RULES, BLOCKED_HOSTS).withColumnRenamed("id", "page_id")


def learned_quality_rules(docs: DataFrame, labels: DataFrame) -> decision_lists.Learned:
    """Quality rules learned from documents that are labelled poor or toxic, or neither."""
    shared_root(docs.sparkSession)
    return decision_lists.learn(docs, "doc_id", "text", labels, "doc_id", F.col("quality") == 0, F.col("toxic") == 1)


def judged_documents(docs: DataFrame, learned: decision_lists.Learned) -> DataFrame:
    """The columns of ``docs`` but its ``text``, with text statistics, ``base_failed`` and ``kept``.

    A text fails the fixed rules with fewer than 20 words, or if over 30 % of
    them lie in repeated windows; it is kept if it passes these and the
    learned rules.
    """
    judged = decision_lists.apply_rules(docs, "text", learned)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("failed").isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged_documents(docs, learned_quality_rules(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("failed").alias("failed_rule"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample of the documents that resemble good ones, as large as the share of good ones among the labels."""
    labels = read_table(spark, data_dir, "labels")
    is_good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.coalesce(is_good, F.lit(False)).cast("int"))).first()[0] or 0.0
    docs = read_table(spark, data_dir, "documents")
    drawn = resample(docs, "doc_id", "text", labels.filter(is_good).select("doc_id"), share)
    return drawn.select(F.col("id").alias("doc_id"), "log_weight", F.lit(True).alias("kept"))


def token_model(tokenizer_dir: str | None = None) -> bytes:
    """Bytes of the SentencePiece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, checked against the SentencePiece library and by decoding."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, "text", token_model()).withColumn("n_tokens", F.size("ids"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that nearly repeat an earlier line."""
    found = repeated_lines(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "line")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048; a checksum stands for the ids."""
    spec = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    pieces = token_pieces(read_table(spark, data_dir, "documents"), "doc_id", "text", spec)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, "length", ["id", "piece"]).withColumnRenamed("id", "doc_id")
