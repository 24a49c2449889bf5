"""The operators applied to whole tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm import decontamination, divergence, exact_duplicates, languages, licenses, near_duplicates, packing, passages, sentence_pieces, toxicity, vector_codes, warc
from staysort.llm import token_counts as tokens
from staysort.session import stored, work_dir

TOKENIZER_DIR = "TOKENIZER_DIR"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive, as a response or a revisit, and read back."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    records = warc.mark_revisits(pages, "page_id", "html").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"),
        "payload_digest", "refers_to",
    )
    archives = work_dir(spark, "archives")
    warc.write_archives(records, archives, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    found = warc.read_archives(spark, archives)
    return found.select(
        F.expr("try_cast(record_id as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "error",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions and license templates in every document."""
    return licenses.scan_licenses(_texts(spark, folder)).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark wording, and of which items."""
    found = decontamination.find_contamination(_texts(spark, folder), _table(spark, folder, "benchmark"))
    return found.drop("text", "spans")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(_texts(spark, folder), vocabulary("word_bpe_49k.json")).drop("text")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each stays."""
    return exact_duplicates.mark_exact_duplicates(_texts(spark, folder)).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    prints = near_duplicates.add_fingerprints(_texts(spark, folder)).drop("text")
    grouped = near_duplicates.group_near_duplicates(prints)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    kept = passages.remove_repeated_passages(_texts(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None):
    """Weights learned from labelled documents that are not held out."""
    docs = _texts(spark, folder) if docs is None else docs.select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return toxicity.train_toxicity(toxicity.labelled_sample(docs, labels, "doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    scored = toxicity.score_toxicity(_texts(spark, folder), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return packing.pack_documents(_texts(spark, folder), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by compression."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = languages.learn_dictionaries(documents.where(~held_out()))
    found = languages.identify_languages(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "uncertain")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and which terms set them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sentence pieces and as the text that these pieces give back."""
    encoded = sentence_pieces.encode_pieces(_texts(spark, folder), vocabulary("piece_bpe_32k.model"), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a short code, and what the codes lose in total for each label."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector_codes")
    lost = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )
