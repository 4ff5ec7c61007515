"""Map study programs to career paths.

Adverts that mention a subject, such as "Risk Modeller, Statistics", indicate which occupations its graduates enter.
Associations learned from these few adverts generalize to all adverts for the same occupations, even those that share no
words with the program. Large occupations mention every subject occasionally, so only statistically significant positive
associations are kept.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_adverts_with_pay
from gradmart.analytics.pay import with_relative_pay
from gradmart.analytics.study_costs import get_priced_offers
from gradmart.models.occupations import (
    map_titles_to_occupations,
    title_occupations,
    with_occupation,
)
from gradmart.operators.joins import Lookup
from gradmart.operators.phrases import normalize_phrase, with_mentioned_phrases
from gradmart.operators.quantiles import ALL_ROWS, exact_medians
from gradmart.session import checkpoint, run_concurrently

# Shrink each program's pay estimate toward the national median by adding this many pseudo-observations.
_PRIOR_ADVERTS = 5

ERROR_RATE = 0.05


def program_career_paths(
    costs: DataFrame, postings: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return the occupations significantly associated with each ``subject`` (a normalized program name).

    ``evidence_adverts`` counts the occupation's adverts that mention the subject, ``share`` is their fraction of all
    ``subject_adverts``, and ``lift`` is the ratio of observed to expected mentions. A subject that is mentioned but has
    no significant association gets one row with a null occupation. ``error_rate`` is the family-wise error rate: it
    bounds the probability of finding any path if titles and subjects are independent.
    """
    pairs = _test_associations(
        costs,
        checkpoint(title_occupations(postings).filter("occupation IS NOT NULL")),
        error_rate,
    )
    paths = pairs.filter("is_link").selectExpr(
        "phrase AS subject",
        "occupation",
        "evidence AS evidence_adverts",
        "occupation_adverts",
        "evidence / subject_adverts AS share",
        "evidence / expected AS lift",
        "subject_adverts",
    )
    by_subject = pairs.groupBy(F.col("phrase").alias("subject"), "subject_adverts")
    unlinked = (
        by_subject.agg(F.bool_or("is_link").alias("is_linked"))
        .filter("NOT is_linked")
        .drop("is_linked")
    )
    return paths.unionByName(unlinked, allowMissingColumns=True)


def match_programs_to_careers(
    costs: DataFrame, postings: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return the careers, expected pay and payback period in years for each country, program and level.

    Careers are the occupations from ``program_career_paths``. Each is weighted by its observed minus expected mentions
    of the program, and ``main_career`` is the one with the highest weight. ``expected_pay`` is the country's median pay
    times the careers' weighted mean relative pay. ``career_adverts`` counts all adverts for those occupations. Programs
    without careers fall back to the national median; countries without pay data get no estimate.
    """
    course_keys = ("country", "program", "level")
    program_offers = get_priced_offers(costs).filter(F.col("program").isNotNull())
    adverts = with_relative_pay(get_adverts_with_pay(costs, postings, "title"))
    titles, courses, national_pay_lookup = run_concurrently(
        costs.sparkSession,
        lambda: checkpoint(
            map_titles_to_occupations(adverts).filter("occupation IS NOT NULL")
        ),
        lambda: exact_medians(
            program_offers,
            course_keys,
            {"median_cost": "total_cost"},
            {"offers": ALL_ROWS},
        ),
        lambda: Lookup(
            adverts.selectExpr("country_name AS country", "national_pay").distinct(),
            ["country"],
        ),
    )
    premium_lookup, links = run_concurrently(
        costs.sparkSession,
        lambda: _occupation_premiums(with_occupation(adverts, titles)),
        lambda: _test_associations(costs, titles, error_rate).filter("is_link"),
    )
    weighted_links = premium_lookup.attach(links, ["phrase"]).withColumn(
        "weight", F.expr("evidence - expected")
    )
    mean_excess = F.expr("sum(weight * (premium - 1)) / sum(weight)")
    careers = weighted_links.groupBy("phrase").agg(
        F.min(F.struct(-F.col("weight"), "occupation"))["occupation"].alias(
            "main_career"
        ),
        F.count("*").alias("careers"),
        F.sum("evidence").alias("evidence_adverts"),
        F.sum("adverts").alias("career_adverts"),
        F.round(
            mean_excess * F.sum("evidence") / (F.sum("evidence") + _PRIOR_ADVERTS), 6
        ).alias("excess"),
    )
    matched = Lookup(careers, ["phrase"]).attach(
        courses.withColumn("phrase", normalize_phrase("program")), course_keys
    )
    count_cols = ["careers", "evidence_adverts", "career_adverts"]
    return national_pay_lookup.attach(
        matched.fillna(0, [*count_cols, "excess"]), course_keys
    ).selectExpr(
        *course_keys,
        "offers",
        "median_cost",
        "main_career",
        *count_cols,
        "national_pay * (1 + excess) AS expected_pay",
        "median_cost / expected_pay AS payback_years",
    )


def _occupation_premiums(adverts: DataFrame) -> Lookup:
    """Build a lookup of each occupation's ``adverts`` count and ``premium`` (median relative pay)."""
    premiums = exact_medians(
        adverts, ["occupation"], {"premium": "relative_pay"}, {"adverts": ALL_ROWS}
    )
    return Lookup(premiums, ["occupation"])


def _test_associations(
    costs: DataFrame, titles: DataFrame, error_rate: float
) -> DataFrame:
    """Return co-occurring program ``phrase`` and ``occupation`` pairs, flagging significant ones with ``is_link``.

    ``evidence`` counts the adverts that have both. Uses a likelihood-ratio test on the 2x2 contingency table, with a
    Bonferroni correction over all possible pairs.
    """
    subjects = (
        costs.select("program")
        .distinct()
        .select(normalize_phrase("program").alias("phrase"))
    )
    mentions = with_mentioned_phrases(titles, "title", subjects, ["title"])
    pairs = checkpoint(
        mentions.groupBy("phrase", "occupation").agg(F.sum("adverts").alias("evidence"))
    )
    subject_totals, occupation_totals, (num_adverts, num_occupations) = (
        run_concurrently(
            costs.sparkSession,
            lambda: Lookup(
                pairs.groupBy("phrase").agg(F.sum("evidence").alias("subject_adverts")),
                ["phrase"],
            ),
            lambda: Lookup(
                titles.groupBy("occupation").agg(
                    F.sum("adverts").alias("occupation_adverts")
                ),
                ["occupation"],
            ),
            titles.agg(F.sum("adverts"), F.count_distinct("occupation")).first,
        )
    )
    n_both = F.col("evidence")
    total = F.lit(num_adverts).cast("double")
    n_subject = F.col("subject_adverts").cast("double")
    n_occupation = F.col("occupation_adverts")

    def llr_term(observed: Column, row_total: Column, col_total: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed * total / (row_total * col_total))
        ).otherwise(0.0)

    log_ratio = (
        llr_term(n_both, n_subject, n_occupation)
        + llr_term(n_subject - n_both, n_subject, total - n_occupation)
        + llr_term(n_occupation - n_both, total - n_subject, n_occupation)
        + llr_term(
            total - n_subject - n_occupation + n_both,
            total - n_subject,
            total - n_occupation,
        )
    )
    expected = n_subject * n_occupation / total
    threshold = math.log(
        max(subject_totals.table.count() * num_occupations, 1) / error_rate
    )
    pair_counts = Lookup.attach_all(
        [subject_totals, occupation_totals], pairs, ["phrase", "occupation"]
    )
    return pair_counts.withColumns(
        {"expected": expected, "is_link": (n_both > expected) & (log_ratio > threshold)}
    )
