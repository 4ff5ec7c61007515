"""Language identification by Bayesian fusion of text and metadata.

A language's posterior is proportional to the product of the text likelihood, the likelihood of the language declared
in the markup, and a host prior. The prior is the language distribution of the host's other documents, smoothed towards
its domain, then its top-level domain (TLD), then the corpus. Long text dominates; short text relies more on metadata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.expressions import let
from gradmart.llm.language_profiles import LanguageProfiles, parse_language_code
from gradmart.llm.storage import stored
from gradmart.operators.joins import Lookup
from gradmart.session import checkpoint

# Country-code TLDs, grouped by their dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
)
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([A-Za-z_-]+)"""
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance thresholds for language identification.

    A declared language is correct with probability ``declared_accuracy``. Each level of the host hierarchy weights its
    parent as ``prior_strength`` documents, and a country-code TLD multiplies its language's odds by ``suffix_odds``.
    A document is accepted if its language is in ``wanted`` (empty allows any) with a posterior of at least
    ``min_confidence``. It gets no language if the fraction of its trigrams in any profile is below ``min_familiar``.
    """

    declared_accuracy: float = 0.9
    prior_strength: float = 10.0
    suffix_odds: float = 10.0
    min_confidence: float = 0.6
    min_familiar: float = 0.5
    wanted: tuple[str, ...] = ()


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, visible ``text``, ``declared`` language and ``host`` from pages with ``url`` and ``html``."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        F.regexp_extract(F.trim("url"), _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_evidence(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the evidence columns from documents, mapping ``lang`` to ``declared`` and ``source`` to ``host``."""
    return documents.select(
        "doc_id",
        *extra_cols,
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    id_cols: Sequence[str],
    profiles: LanguageProfiles,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict ``language``, ``confidence`` and the ``kept`` flag from each row's ``text``, ``declared`` and ``host``.

    ``id_cols`` are passed through, and ``text_language`` is the text-only prediction. Text is read once and never
    shuffled. Null or unknown declared languages are ignored, and rows without a host use the corpus prior. Text with
    no letters or no matching profile gets a null language and is not kept. Ties are broken alphabetically, and
    duplicate rows are preserved. If there are no profiles, every text that contains letters is kept.
    """
    host = F.nullif(F.lower("host"), F.lit("")).alias("host")
    text_scores = profiles.evidence(evidence.sparkSession, "text").alias("weighed")
    df = evidence.select(
        F.struct(*id_cols).alias("ids"),
        host,
        parse_language_code("declared").alias("declared"),
        text_scores,
    )
    df = df.select("ids", "host", "declared", "weighed.*")
    if not profiles.languages:
        null_language = F.lit(None).cast("string")
        return _select_predictions(
            df, null_language, null_language, F.lit(0.0), F.col("trigrams") > 0
        )

    is_identifiable = (F.col("trigrams") > 0) & (
        F.col("familiar") >= config.min_familiar * F.col("trigrams")
    )
    votes = F.transform(
        _softmax(F.col("log_likelihoods")),
        lambda prob: F.when(is_identifiable, prob).otherwise(0.0),
    )
    df = _with_priors(stored(df.withColumn("votes", votes)), profiles.languages, config)

    languages = F.lit(profiles.languages)
    mismatch_prob = (1 - config.declared_accuracy) / max(len(profiles.languages) - 1, 1)

    def log_posterior(log_likelihood: Column, i: Column) -> Column:
        declared_prob = F.when(
            languages[i] == F.col("declared"), config.declared_accuracy
        ).otherwise(mismatch_prob)
        return log_likelihood + F.log(declared_prob) + F.log(F.col("prior")[i])

    def predict_language(probs_col: str) -> Column:
        return F.when(
            is_identifiable,
            F.get(
                languages,
                (F.array_position(probs_col, F.array_max(probs_col)) - 1).cast("int"),
            ),
        )

    df = df.withColumn(
        "posterior", _softmax(F.transform("log_likelihoods", log_posterior))
    )
    language = predict_language("posterior")
    confidence = F.when(is_identifiable, F.array_max("posterior")).otherwise(0.0)
    is_allowed = language.isin(*config.wanted) if config.wanted else F.lit(True)
    is_accepted = is_identifiable & is_allowed & (confidence >= config.min_confidence)
    return _select_predictions(
        df, predict_language("votes"), language, confidence, is_accepted
    )


def filter_identified_documents(
    documents: DataFrame,
    profiles: LanguageProfiles,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the accepted documents with all their columns, correcting ``lang`` where the prediction differs."""
    content_hash = F.xxhash64(
        *(F.struct(name, F.isnull(name)) for name in ("text", "lang", "source"))
    ).alias("content")
    join_keys = ["doc_id", "content"]
    predictions = identify_languages(
        extract_document_evidence(documents, content_hash), join_keys, profiles, config
    )
    # Join back only rejected or relabelled rows. There are usually few enough to avoid shuffling the text.
    changes = (
        predictions.filter("NOT kept OR NOT language <=> declared")
        .select(*join_keys, "language", "kept")
        .distinct()
    )
    keyed_documents = documents.select(
        "doc_id", content_hash, F.struct("*").alias("document")
    )
    accepted = (
        Lookup(changes, join_keys)
        .attach(keyed_documents, [])
        .filter("kept IS NOT FALSE")
    )
    corrected = F.col("document").withField(
        "lang", F.coalesce("language", "document.lang")
    )
    return accepted.select(corrected.alias("document")).select("document.*")


def _select_predictions(
    df: DataFrame,
    text_language: Column,
    language: Column,
    confidence: Column,
    is_accepted: Column,
) -> DataFrame:
    output_cols = {
        "text_language": text_language,
        "language": language,
        "confidence": confidence,
        "kept": is_accepted,
    }
    return df.select(
        "ids.*",
        "host",
        "declared",
        *(column.alias(name) for name, column in output_cols.items()),
    )


def _with_priors(
    df: DataFrame, languages: list[str], config: FusionConfig
) -> DataFrame:
    """Add a leave-one-out host ``prior``. Each row's own vote is excluded to avoid double-counting its text."""

    def sum_votes(votes_col: str) -> Column:
        # Decimal sums are order-independent, which keeps the results deterministic across runs.
        decimal_votes = (
            F.col(votes_col)[i].cast("decimal(28, 9)") for i in range(len(languages))
        )
        return F.array(
            *(
                F.coalesce(F.sum(vote).cast("double"), F.lit(0.0))
                for vote in decimal_votes
            )
        )

    parent_cols = {
        "domain": F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
        "suffix": F.nullif(F.regexp_extract("host", r"\.([a-z][^.]*)$", 1), F.lit("")),
    }
    hosts = checkpoint(
        df.groupBy("host")
        .agg(sum_votes("votes").alias("host_votes"))
        .withColumns(parent_cols)
    )
    corpus_votes = hosts.agg(sum_votes("host_votes")).first()[0]
    host_lookup = hosts.filter("host IS NOT NULL")
    for level in parent_cols:
        totals = (
            hosts.dropna(subset=level)
            .groupBy(level)
            .agg(sum_votes("host_votes").alias(f"{level}_votes"))
        )
        host_lookup = Lookup(totals, [level]).attach(
            host_lookup, ["host"], keys_as_in=hosts
        )

    def suffix_odds(language: str) -> Column:
        is_dominant = F.col("suffix").isin(list(SUFFIXES_BY_LANGUAGE.get(language, ())))
        return F.when(is_dominant, config.suffix_odds).otherwise(1.0)

    prior = _normalize_weights(
        F.array(
            *(
                suffix_odds(lang) * (votes + 1)
                for lang, votes in zip(languages, corpus_votes)
            )
        )
    )
    for level in ("suffix", "domain", "host"):
        total_votes = F.coalesce(f"{level}_votes", "votes")
        other_votes = F.zip_with(
            total_votes,
            "votes",
            lambda total, row_vote: F.greatest(total - row_vote, F.lit(0.0)),
        )
        prior = _normalize_weights(
            F.zip_with(
                other_votes,
                prior,
                lambda votes, parent: votes + config.prior_strength * parent,
            )
        )
    return (
        Lookup(host_lookup, ["host"])
        .attach(df, ["ids"])
        .withColumn("prior", F.explode(F.array(prior)))
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda divisor: F.transform(values, lambda x: x / divisor))

    return let(weights, normalize)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize_weights(let(logits, exponentiate))
