"""The corpus pipeline: raw documents to token ids and the text they decode to, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.bpe import encoded
from retailmart.llm.jaccard import similar_documents
from retailmart.llm.jobs import vocabulary_file
from retailmart.llm.lines import without_repeated_lines
from retailmart.llm.links import rows_of, rows_without
from retailmart.llm.mixing import mixed
from retailmart.llm.rules import judged
from retailmart.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # A filter on `kept` would be moved into the projection and repeat its measures many times over.
    # explode() drops the other rows without that: it makes no row of a NULL.
    kept = F.explode(F.when(F.col("kept"), F.array(F.lit(True))))
    return judged(docs).select(*docs.columns, kept.alias("__kept")).drop("__kept")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that stand in earlier ones; n_chars follows the text.

    A document whose lines all stand in earlier ones is a copy as a whole, and goes.
    """
    kept = without_repeated_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def single_rows(docs: DataFrame) -> DataFrame:
    """One row for each id, and for each text without an id.

    An id names one document; of rows that repeat it, one with the longest text stays.
    """
    own_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", own_text))
    # Repeated rows are rare, so only they are shuffled with their texts.
    repeated = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__key")
    repeated = written(repeated, "repeated-keys")
    if repeated.isEmpty():
        return docs
    row = F.max(F.struct(F.char_length("text").alias("size"), F.struct(*docs.columns).alias("doc"))).alias("row")
    single = rows_of(keyed, repeated, "__key").groupBy("doc_id", own_text.alias("own_text")).agg(row).select("row.doc.*")
    return written(rows_without(keyed, repeated, "__key").select(*docs.columns).unionByName(single), "single-rows")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the smallest, of each class of near-duplicates, in one row."""
    docs = single_rows(docs)
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return rows_without(docs, written(others, "duplicates"), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, once for each round that takes them."""
    rows = mixed(docs).where("rounds > 0")
    return rows.withColumn("round", F.explode(F.sequence(F.lit(1), F.col("rounds")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them in place of its own."""
    return encoded(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
