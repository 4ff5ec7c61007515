"""Licence detection by matching digests of canonicalized text.

Text is normalized for case, punctuation, whitespace, list markers, copyright lines and spelling variants, then hashed
and joined to the digests of known licences. Matching is exact after normalization: a licence with an added clause, or
a sentence that only mentions one, does not match. Each paragraph and line is looked up as well as the full text, to
detect notices embedded in longer documents. An embedded multi-paragraph licence matches if all of its paragraphs
appear consecutively and in order.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.llm.expressions import let, text_or_empty
from gradmart.llm.licence_catalog import LICENCES, TERMS, iter_licence_texts
from gradmart.operators.joins import Lookup, size_in_bytes
from gradmart.session import checkpoint, checkpoint_with_metrics

# Spelling variant -> canonical spelling, applied after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "licenc": "licens",
    "organisation": "organization",
    "programme": "program",
    "whilst": "while",
}

# Match a copyright line (up to any "all rights reserved") or a numbered or lettered list marker.
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[]y)|©|\(c\)\h*+\d{4})[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_MARKER = r"\(?(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_LINE_OPENING = rf"\n[\h#*/;%!-]*+(?:{_COPYRIGHT}|{_LIST_MARKER})"

# Treat "Version 2.0", "v2" and "2" as equivalent.
_VERSION_WORDING = r"v(?:ersion)?[\s.]*+(?=\d)|\.0(?!\d)"
_PUNCTUATION = r"[^a-z0-9\n\p{L}\p{Nd}]+"
_PARAGRAPH_BREAK = r"\n\n+"

# Fits about 100,000 catalog texts. The memory cost is worth it to avoid shuffling a digest for every line.
_BROADCAST_BYTES = 16 * 2**20


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return ``licence``, ``terms`` and ``text`` for the bundled licences. Append rows to add custom licences."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_licence_texts()))), ["licence", "terms", "text"]
        )
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from one file per licence, e.g. ``GPL-3.0.txt``. Unrecognized licences get null terms."""
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    terms_by_licence = F.map_from_arrays(
        F.lit(list(LICENCES)), F.lit([terms for terms, _ in LICENCES.values()])
    )
    base_licence = F.regexp_replace(licence, r"-(only|or-later)$", "")
    files_df = spark.read.text(folder, wholetext=True)
    return files_df.select(
        licence.alias("licence"),
        terms_by_licence[base_licence].alias("terms"),
        F.col("value").alias("text"),
    )


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the canonicalized text."""
    return _digest(_canonicalize_lines(text))


def scan_licences(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match documents against a licence ``catalog`` such as ``default_catalog``. Shuffles digests, never text.

    Returns ``doc_id``, the canonical text's ``digest``, ``whole_text_licence`` (set if the full text matches), sorted
    ``licences`` (full-text matches, or else embedded matches), and their most restrictive ``terms`` (null if no match).

    Null text never matches. Duplicate rows are preserved and ids may be null. If two licences have the same canonical
    text, both are listed and ``whole_text_licence`` is the first alphabetically.
    """
    segments = F.posexplode_outer(
        let(_canonicalize_lines("text"), _split_segments)
    ).alias("position", "part")
    digests_df = documents.select(
        "doc_id", F.xxhash64("text").alias("content"), "text"
    ).select("doc_id", "content", segments)
    digests_df = digests_df.withColumn("digest", _digest(F.col("part"))).drop("part")
    is_full_text = F.col("position") == 0
    candidates_df = _join_catalog_digests(
        digests_df, _build_catalog_digests(catalog)
    ).filter(is_full_text | F.col("match").isNotNull())

    # Gaps and islands: consecutive, in-order paragraphs of a licence share the same start position.
    run_start = F.when(F.col("pieces") > 1, F.col("position") - F.col("piece")).alias(
        "start"
    )
    runs_df = candidates_df.groupBy(
        "doc_id", "content", "match", "wording", "pieces", run_start
    ).agg(
        F.count_if(is_full_text).cast("int").alias("copies"),
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.size(F.collect_set("piece")).alias("present"),
    )
    complete_match = F.when(F.col("present") == F.col("pieces"), F.col("match"))
    doc_matches_df = runs_df.groupBy("doc_id", "content").agg(
        F.collect_set(F.when(F.col("copies") > 0, complete_match)).alias("whole"),
        F.collect_set(complete_match).alias("anywhere"),
        F.max("copies").alias("copies"),
        F.max("digest").alias("digest"),
    )
    matches = F.when(F.size("whole") > 0, F.col("whole")).otherwise(F.col("anywhere"))
    result = F.struct(
        "doc_id",
        "digest",
        F.array_min("whole.licence").alias("whole_text_licence"),
        F.sort_array(F.array_distinct(matches["licence"])).alias("licences"),
        F.array_max(matches)["terms"].alias("terms"),
    )
    return doc_matches_df.select(F.inline(F.array_repeat(result, F.col("copies"))))


def _build_catalog_digests(catalog: DataFrame) -> DataFrame:
    """Compute a ``digest`` for each full catalog text and for each paragraph (keyed by ``wording`` and ``piece``)."""
    strictness = F.array_position(F.lit(list(TERMS)), F.col("terms")).alias(
        "strictness"
    )
    match = F.struct(strictness, "terms", "licence").alias("match")
    canonical_df = catalog.select(
        match, _canonicalize_lines("text").alias("lines")
    ).filter("lines != ''")
    segmentations = F.array_distinct(
        F.array(F.array("lines"), F.split("lines", _PARAGRAPH_BREAK))
    )
    segments_df = canonical_df.select(
        "match", F.explode(segmentations).alias("parts")
    ).select(
        "match",
        F.when(F.size("parts") > 1, F.xxhash64("parts")).alias("wording"),
        F.size("parts").alias("pieces"),
        F.posexplode("parts").alias("piece", "part"),
    )
    return (
        segments_df.withColumn("digest", _digest(F.col("part"))).drop("part").distinct()
    )


def _join_catalog_digests(digests_df: DataFrame, known: DataFrame) -> DataFrame:
    """Left-join the catalog digests: broadcast if small, otherwise use a shuffle join that salts frequent lines."""
    known, [size_bytes] = checkpoint_with_metrics(known, size_in_bytes(known))
    if size_bytes <= _BROADCAST_BYTES:
        return digests_df.join(F.broadcast(known), "digest", "left")
    return Lookup(known, ["digest"], stored=True, size=size_bytes).attach(
        checkpoint(digests_df), ["doc_id", "content"]
    )


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to the lowercase letters and digits used for matching, preserving internal line breaks."""
    lines = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text_or_empty(text))), _LINE_OPENING, "\n"
    )
    normalized = F.replace(
        F.regexp_replace(lines, _VERSION_WORDING, ""), F.lit("&"), F.lit("and")
    )
    return F.btrim(F.regexp_replace(normalized, _PUNCTUATION, ""), F.lit("\n"))


def _split_segments(lines: Column) -> Column:
    """Concatenate the distinct full-text, paragraph and line segmentations, each terminated by an empty string."""
    terminated = F.concat(lines, F.lit("\n\n"))
    segmentations = F.array(
        F.array(lines, F.lit("")),
        F.split(terminated, _PARAGRAPH_BREAK),
        F.split(terminated, r"\n+"),
    )
    return F.flatten(F.array_distinct(segmentations))


def _digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)
