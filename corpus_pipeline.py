"""Clean a folder's documents for training a language model, stage by stage.

Each stage takes all documents that the one before kept, written as Parquet
and read again.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import queries
from adlens.llm.decontamination import benchmark_overlap
from adlens.llm.line_dedup import remove_repeated_lines
from adlens.llm.minhash import near_duplicates
from adlens.llm.sentencepiece_codec import encode_texts
from adlens.session import new_work_path, read_table


def _row_id() -> Column:
    """Names a document by its id and text, so that texts which share an id are told apart."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def _chosen(docs: DataFrame, row_ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose :func:`_row_id` is in the column ``id`` of ``row_ids`` (``left_semi``) or isn't (``left_anti``)."""
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_key"))
    return docs.join(row_ids, key == row_ids["id"], how)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the folder's labels.

    Null and empty texts have no words, so they fail.
    """
    learned = queries.learned_quality_rules(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return queries.judged_documents(rows, learned).filter("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents that lose all their text by that.

    Documents whose text was null or empty before stay.
    """
    had_text = "had_text"
    while had_text in docs.columns:
        had_text += "_"
    marked = docs.withColumn(had_text, F.coalesce(F.length("text") > 0, F.lit(False)))
    left = remove_repeated_lines(marked, "doc_id", "text").filter(~F.col(had_text) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles overlap by 80 % or more.

    Rows that repeat both id and text are one document.  Null and empty texts
    are like no other.
    """
    groups = near_duplicates(docs.select(_row_id().alias("id"), "text"), "id", "text", percent=80)
    copied = groups.groupBy("id").agg(F.any_value("component").alias("component"), F.count("*").alias("copies"))
    copied = copied.filter("copies > 1 OR id != component").checkpoint()
    kept = _chosen(docs, copied.select("id"), "left_anti")
    repeated = copied.filter("id = component").select("id")
    if not repeated.isEmpty():
        kept = kept.union(_chosen(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    rows = docs.select(_row_id().alias("id"), "text")
    found = benchmark_overlap(rows, "id", "text", read_table(spark, data_dir, "benchmark"), "item_id", "text")
    return _chosen(docs, found.filter(F.size("hits") > 0).select("id"), "left_anti")


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document instead of its text."""
    return encode_texts(docs, "text", queries.token_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the tables between them stay in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
