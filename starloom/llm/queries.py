"""Queries that run each corpus operator over a full corpus table with production parameters.

The corpus directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each a Parquet file or directory named ``<table>.parquet``.
Large outputs, such as token ids and payloads, are reported as digests.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha1

from starloom.llm.decontamination import find_contaminated_documents
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.files import new_temp_path
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.packing import chunk_documents, assign_chunks_to_sequences
from starloom.llm.simhash import find_near_duplicates
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.tokens import Vocabulary
from starloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from starloom.llm.url_filter import apply_url_rules
from starloom.llm.warc import read_pages, write_archives

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    vocabulary = _load_vocabulary(
        docs.sparkSession, tokenizer_dir, "byte_bpe_50k.json", end_id=0
    )
    chunks_df = assign_chunks_to_sequences(
        chunk_documents(docs, vocabulary, SEQUENCE_TOKENS), SEQUENCE_TOKENS, carry=crc32
    )
    checksum = col("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all document chunks with their positions in the training sequences."""
    return build_packing_layout(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_file_contents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return a summary row per document."""
    output_dir = new_temp_path(spark, "tokens")
    vocabulary = _load_vocabulary(spark, tokenizer_dir, "word_bpe_49k.json", end_id=1)
    write_token_files(
        read_table(spark, corpus_dir, "documents"), output_dir, vocabulary
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_exact_duplicates(docs, new_temp_path(spark, "hash-index")).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return documents containing at least half of a benchmark item, with that item and the matching passages."""
    docs, benchmark = (
        read_table(spark, corpus_dir, table) for table in ("documents", "benchmark")
    )
    return find_contaminated_documents(docs, benchmark).drop("text_hash")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out from training for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _is_in_fold(folds=5, fold=0)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus. One quarter of the labels is held out for evaluation."""
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    scores = score_toxicity(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back through the index and return a summary row per page."""
    pages = read_table(spark, corpus_dir, "pages")
    output_dir = new_temp_path(spark, "archives")
    write_archives(pages, output_dir)
    return read_pages(pages, output_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        *("record_type", "refers_to"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the crawl policy rule matching each page's URL. Pages with no matching rule are allowed."""
    verdicts, hosts, paths = zip(*URL_RULES)
    rules = spark.createDataFrame(
        pa.table({"verdict": verdicts, "host": hosts, "path": paths})
    )
    return apply_url_rules(read_table(spark, corpus_dir, "pages"), rules)


def _is_in_fold(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(folds=4, fold=2)


def _load_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None, filename: str, end_id: int
) -> Vocabulary:
    return Vocabulary(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename),
        end_id,
    )
