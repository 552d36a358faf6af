"""The corpus operators applied to whole tables: ``(spark, location) -> DataFrame``.

``location`` is a folder with the tables ``documents``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.llm import alignment, contamination, language, licences, manifest, mixing, packing, personal_data, quality, secrets, simhash, token_files
from txsentry.llm.encoding import vocabulary_path
from txsentry.llm.storage import fresh_path, stored


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, robust distance and verdict of every document."""
    return quality.judge_quality(table(spark, location, "documents"))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    return language.identify(table(spark, location, "pages"), table(spark, location, "documents"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(table(spark, location, "documents"))


def flat_token_counts(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts read back from flat files of all documents' ids."""
    path = fresh_path(spark, "flat-tokens")
    token_files.write_flat(table(spark, location, "documents"), path, vocabulary_path(vocabulary))
    return token_files.count_flat(spark, path)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, location, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secrets.secret_report(table(spark, location, "documents"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often each document enters the mix of sources."""
    return mixing.sample_mix(table(spark, location, "documents"))


def token_index(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Start, length and checksum of every document in ORC token files written from the table."""
    path = fresh_path(spark, "orc-tokens")
    token_files.write_orc(table(spark, location, "documents"), path, vocabulary_path(vocabulary))
    return token_files.read_orc_index(spark, path)


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices in the documents' paragraphs."""
    return licences.find_licences(table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold copies of benchmark items."""
    return contamination.find_leaks(table(spark, location, "documents"), table(spark, location, "benchmark"))


def packed_documents(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    pieces = stored(packing.token_pieces(table(spark, location, "documents"), vocabulary_path(vocabulary, packing.VOCABULARY)), "token-pieces")
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def dataset_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which every seventh ``n_chars`` is one too high."""
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    changed = {"n_chars": F.col("n_chars") + F.when(tampered, 1).otherwise(0)}
    proved = manifest.manifest(table(spark, location, "documents"), changed)
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def tokenizer_alignment(spark: SparkSession, location: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common the links between them are."""
    return alignment.align_tokens(table(spark, location, "documents"), vocabulary_path(first), vocabulary_path(second, alignment.SECOND))
