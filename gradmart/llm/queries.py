"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.llm.backoff_scoring import score_documents
from gradmart.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from gradmart.llm.language_profiles import fit_language_profiles
from gradmart.llm.licence_scan import default_catalog, scan_licences
from gradmart.llm.mixing import MixConfig, plan_mix, repeating_weights
from gradmart.llm.near_duplicates import BitMinHash, near_duplicate_groups
from gradmart.llm.order_minhash import fingerprint_documents
from gradmart.llm.packing import pack_documents
from gradmart.llm.quality import assess_quality, fit_line_model
from gradmart.llm.recompression import remove_repeated_passages
from gradmart.llm.secret_scan import fit_randomness_model, labelled_tokens, scan_secrets

TRAINING_MIX = MixConfig(repeating_weights([3, 1, 2]), volume=1.5, max_copies=2)
END_OF_DOCUMENT_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-sensitive fingerprint for each document."""
    return fingerprint_documents(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a seventh of them from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(
        read_table(spark, data_dir), train=~F.coalesce(is_held_out, F.lit(False))
    )
    base_score = F.col("unigram_score").alias("base_score")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        *count_cols,
        base_score,
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, along with the statistics for the count-based rules."""
    documents = read_table(spark, data_dir)
    assessed = assess_quality(
        documents, fit_line_model(documents, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_boilerplate_lines = (
        F.size("boilerplate_lines").cast("long").alias("n_boilerplate_lines")
    )
    base_failed = F.col("failed_counts").alias("base_failed")
    return assessed.select(
        "doc_id", *count_cols, base_failed, "kept", "content_share", n_boilerplate_lines
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag each group's canonical document."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), BitMinHash(threshold=0.85)
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id").alias("kept"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the pattern matches, plus all detected spans."""
    documents = read_table(spark, data_dir)
    findings = scan_secrets(documents, fit_randomness_model(labelled_tokens(documents)))
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    count_cols = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in pattern_kinds
    )
    digest = F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias(
        "base_sha256"
    )
    return findings.select(
        "doc_id", *count_cols, digest, format_spans("spans").alias("spans")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir), tokenizer_file(), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every raw page and document. Each row has either a ``doc_id`` or a ``page_id``."""
    documents = read_table(spark, data_dir)
    pages = read_table(spark, data_dir, "pages")
    evidence = extract_document_evidence(documents).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(
        evidence, ["doc_id", "page_id"], fit_language_profiles(documents)
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, either as full licence text or as a notice."""
    scanned = scan_licences(read_table(spark, data_dir), default_catalog(spark))
    return scanned.withColumn("licences", F.array_join("licences", ","))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a digest of its remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
