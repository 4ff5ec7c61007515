"""Normalize free-text job titles into occupations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_adverts_with_pay, get_latest_adverts
from gradmart.analytics.pay import with_relative_pay
from gradmart.operators.components import connected_components
from gradmart.operators.joins import Lookup
from gradmart.operators.phrases import normalize_phrase, with_mentioned_phrases
from gradmart.operators.picking import last_row_per_key
from gradmart.operators.quantiles import ALL_ROWS, exact_medians
from gradmart.operators.spelling import one_edit_pairs
from gradmart.schemas import UNKNOWN_NAME
from gradmart.session import checkpoint, run_concurrently

# Title prefixes that indicate seniority rather than the role.
SENIORITY_WORDS = (
    "intern",
    "trainee",
    "graduate",
    "junior",
    "jr",
    "mid",
    "senior",
    "sr",
    "lead",
    "principal",
    "chief",
)

# Boilerplate words that describe the vacancy rather than the role. Title parts containing only these are ignored.
VACANCY_WORDS = (
    "apply",
    "asap",
    "contract",
    "d",
    "f",
    "fixed",
    "freelance",
    "from",
    "full",
    "hiring",
    "home",
    "hybrid",
    "immediate",
    "job",
    "m",
    "month",
    "months",
    "needed",
    "new",
    "night",
    "now",
    "on",
    "onsite",
    "part",
    "permanent",
    "ref",
    "remote",
    "required",
    "shift",
    "site",
    "start",
    "temporary",
    "term",
    "time",
    "urgent",
    "urgently",
    "vacancy",
    "w",
    "wanted",
    "work",
    "x",
)

_SENIORITY_PATTERN = rf"\A(?:({'|'.join(SENIORITY_WORDS)})(?: |\z))+"
_VACANCY_NOTE_PATTERN = rf"\A(?:(?:{'|'.join(VACANCY_WORDS)}|\d+)(?: |\z))*+\z"
_SEPARATOR_PATTERN = r"""[,;:!()\[\]"|–—]|\s[-/]\s"""


@dataclass(frozen=True)
class GroupingThresholds:
    """Thresholds for selecting a title's role and merging role variants.

    A title part is a known role if it is the only role in at least ``min_share_alone`` of the adverts containing it. A
    role is a variant of another if it contains or misspells it and the other has at least ``variant_ratio`` times as
    many adverts. A role with at least ``attested_adverts`` adverts is never a variant of its own suffix, which keeps
    "civil engineer" separate from "engineer". Roles shorter than ``min_misspelled_length`` are excluded from fuzzy
    matching because they can be one edit away from unrelated roles, such as "baker" and "banker".
    """

    min_share_alone: float = 0.05
    variant_ratio: float = 5.0
    attested_adverts: int = 2
    min_misspelled_length: int = 8


def title_occupations(
    postings: DataFrame, thresholds: GroupingThresholds = GroupingThresholds()
) -> DataFrame:
    """Apply ``map_titles_to_occupations`` to the latest title of each advert in ``postings``."""
    return map_titles_to_occupations(get_latest_adverts(postings, "title"), thresholds)


def map_titles_to_occupations(
    adverts: DataFrame, thresholds: GroupingThresholds = GroupingThresholds()
) -> DataFrame:
    """Return each distinct ``title`` with its ``occupation``, ``seniority`` and ``adverts`` count.

    Titles are split on brackets and separators. The role is the first part that is a known role, falling back to the
    first that is neither a seniority level nor boilerplate. Each connected component of role variants forms an
    occupation, named after its most frequent role. Titles without a role get a null occupation.
    """
    title_counts = (
        adverts.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count("*").alias("adverts"))
    )
    titles = checkpoint(_with_role(title_counts, thresholds))
    roles = checkpoint(
        titles.filter("role IS NOT NULL")
        .groupBy("role")
        .agg(F.sum("adverts").alias("adverts"))
    )

    edges = _variant_edges(roles, thresholds).unionByName(
        roles.selectExpr("role AS a", "role AS b")
    )
    members = checkpoint(
        roles.join(
            connected_components(edges).withColumnRenamed("node", "role"), "role"
        )
    )
    canonical_role = F.min(F.struct(-F.col("adverts"), "role"))["role"].alias(
        "occupation"
    )
    mapped_roles = Lookup(
        members.groupBy("component").agg(canonical_role), ["component"]
    ).attach(members, ["role"])
    mapped_titles = Lookup(mapped_roles.select("role", "occupation"), ["role"]).attach(
        titles, ["title"]
    )
    return mapped_titles.select("title", "occupation", "seniority", "adverts")


def with_occupation(adverts: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``occupation`` from ``titles`` (the output of ``map_titles_to_occupations``), dropping unmatched adverts."""
    mapped_titles = titles.filter("occupation IS NOT NULL").select(
        "title", "occupation"
    )
    return Lookup(mapped_titles, ["title"]).attach(adverts, ["job_id"], "inner")


def occupation_pay_by_country(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return median dollar pay per occupation and country, and its ratio to the national median."""
    adverts = with_relative_pay(get_adverts_with_pay(costs, postings, "title"))
    return exact_medians(
        with_occupation(
            adverts.filter("pay IS NOT NULL"), map_titles_to_occupations(adverts)
        ),
        ["occupation", "country_name"],
        {"median_pay": "pay", "national_ratio": "relative_pay"},
        {"paid_adverts": ALL_ROWS},
    )


def _with_role(titles: DataFrame, thresholds: GroupingThresholds) -> DataFrame:
    """Add the ``role`` and ``seniority`` parsed from each title."""
    parts = F.transform(
        F.split(F.nullif("title", F.lit(UNKNOWN_NAME)), _SEPARATOR_PATTERN),
        lambda part: normalize_phrase(part),
    )
    seniority_levels = F.transform(
        "parts", lambda part: F.regexp_extract(part, _SENIORITY_PATTERN, 1)
    )
    stripped_parts = F.transform(
        "parts", lambda part: F.regexp_replace(part, _SENIORITY_PATTERN, "")
    )
    parsed = titles.withColumn("parts", parts).withColumns(
        {
            "seniority": F.get(F.array_remove(seniority_levels, ""), 0),
            "roles": F.array_distinct(
                F.filter(
                    stripped_parts, lambda role: ~role.rlike(_VACANCY_NOTE_PATTERN)
                )
            ),
        }
    )
    title_cols = ["title", "seniority", "adverts"]
    is_only_role = (F.size("roles") == 1).cast("int").alias("alone")
    candidates = checkpoint(
        parsed.select(
            *title_cols,
            is_only_role,
            F.posexplode_outer("roles").alias("place", "role"),
        )
    )

    is_unknown = F.sum(
        F.col("adverts") * F.col("alone")
    ) < thresholds.min_share_alone * F.sum("adverts")
    role_lookup = Lookup(
        candidates.groupBy("role").agg(is_unknown.alias("is_unknown")), ["role"]
    )
    best_role = F.min(F.struct("is_unknown", "place", "role"))["role"].alias("role")
    return role_lookup.attach(candidates, ["title"]).groupBy(*title_cols).agg(best_role)


def _variant_edges(roles: DataFrame, thresholds: GroupingThresholds) -> DataFrame:
    """Return one edge from each variant ``a`` to its most specific parent role ``b``.

    Limiting each variant to one edge prevents a title that mentions two occupations from merging them.
    """
    phrase_matches, fuzzy_pairs = run_concurrently(
        roles.sparkSession,
        lambda: with_mentioned_phrases(
            roles, "role", roles.selectExpr("role AS phrase"), ["role"]
        ),
        lambda: one_edit_pairs(
            roles.filter(F.length("role") >= thresholds.min_misspelled_length), "role"
        ),
    )
    symmetric_pairs = fuzzy_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (role, phrase)"
    ).join(roles, "role")
    candidates = Lookup(roles.toDF("phrase", "common"), ["phrase"]).attach(
        phrase_matches.unionByName(symmetric_pairs), ["role"]
    )
    has_min_support = F.col("adverts") >= thresholds.attested_adverts
    is_specialization = has_min_support & F.col("role").endswith(
        F.concat(F.lit(" "), "phrase")
    )
    variants = candidates.filter(
        (F.col("common") >= thresholds.variant_ratio * F.col("adverts"))
        & ~is_specialization
    )
    best_matches = last_row_per_key(
        variants.withColumn("length", F.length("phrase")),
        ["role"],
        ["length", "common", "phrase"],
    )
    return best_matches.selectExpr("role AS a", "phrase AS b")
