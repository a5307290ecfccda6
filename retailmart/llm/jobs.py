"""Jobs that apply each operator to its whole table: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.audit import filter_interactions
from retailmart.llm.bpe import encoded
from retailmart.llm.html import extracted
from retailmart.llm.jaccard import similar_documents
from retailmart.llm.lines import without_repeated_lines
from retailmart.llm.mixing import mixed
from retailmart.llm.nearest import highest_products, whole_numbers
from retailmart.llm.passages import without_repeated_passages
from retailmart.llm.rules import judged
from retailmart.llm.secrets import credential_spans
from retailmart.llm.similar_vectors import similar_vectors
from retailmart.llm.urls import alias_links, judged_urls


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its class of near-duplicates."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines, with how many it had and lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those in passages of smaller documents, and a digest of the words kept."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether it is allowed or blocked."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judged_urls(pages.select("page_id", "url"), alias_links(pages))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all places as kind:start:end."""
    found = credential_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"),
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, the rules it fails, and whether it is kept."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = encoded(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), vocabulary_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = whole_numbers(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return highest_products(vectors, vectors.where("id % 50 = 0"), k=5)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links to similar ones of its label, and whether it is the one to keep of its class."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes, source by source, in every order they can be applied in."""
    return filter_interactions(spark, f"{data_dir}/documents.parquet", spark.read.parquet(f"{data_dir}/labels.parquet"))
