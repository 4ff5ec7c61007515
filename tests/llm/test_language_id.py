"""Tests for language identification. The pages and URLs defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from gradmart.llm import queries
from gradmart.llm.language_id import (
    FusionConfig,
    identify_languages,
    filter_identified_documents,
    extract_page_evidence,
)
from gradmart.llm.language_profiles import fit_language_profiles
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

# "bus" is equally frequent in both toy languages, so it cannot distinguish them.
GERMAN = "der zug bus " * 200
FRENCH = "ami oie bus " * 200
EITHER = "bus"


@pytest.fixture(scope="module")
def toy_profiles(spark):
    return fit_language_profiles(
        documents(spark, [(1, GERMAN, "de"), (2, FRENCH, "FR-ca"), (3, "xyz", None)])
    )


def test_identifies_held_out_texts_without_metadata(spark, sample_dir):
    df = queries.read_table(spark, sample_dir)
    test_df = df.filter("doc_id % 2 = 1").withColumns(
        dict.fromkeys(("declared", "host"), F.lit(None).cast("string"))
    )
    actual = identify_languages(
        test_df, ["lang"], fit_language_profiles(df.filter("doc_id % 2 = 0"), 40)
    ).collect()
    assert sum(row.kept and row.language == row.lang for row in actual) >= 0.98 * len(
        actual
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, spread_out, toy_profiles):
    def make_page(url, text, lang_attr=""):
        return (
            url,
            f"<html {lang_attr}><script>{FRENCH}</script><!-- {FRENCH} --><p>{text}</p></html>",
        )

    context = [
        make_page("http://a.berlin.example/", GERMAN),
        make_page("http://a.paris.example/", FRENCH),
    ] * 30
    context += [
        make_page("http://fr.berlin.example/", FRENCH),
        make_page("http://de.paris.example/", GERMAN),
    ] * 10
    cases = {
        make_page("https://new.test/", EITHER, "LANG='fr-BE'"): ("fr", True),
        make_page("https://user@Example.FR:8080/de", EITHER): ("fr", True),
        make_page("example.de", EITHER): ("de", True),
        make_page("http://a.paris.example/x", EITHER): ("fr", True),
        make_page("http://new.paris.example/x", EITHER): ("fr", True),
        make_page("http://de.paris.example/x", EITHER): ("de", True),
        make_page("http://a.paris.example/y", GERMAN, 'lang="fr"'): ("de", True),
        make_page("http://a.berlin.example/y", FRENCH, 'lang="de"'): ("fr", True),
        make_page(None, EITHER, 'lang="zz"'): ("de", False),
        make_page("http://a.paris.example/z", "Совсем другой язык", 'lang="fr"'): (
            None,
            False,
        ),
        ("http://a.paris.example/", None): (None, False),
    }
    rows = [(page_id, *fields) for page_id, fields in enumerate([*cases, *context])]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = sorted(
        identify_languages(
            extract_page_evidence(pages_df), ["page_id"], toy_profiles
        ).collect()
    )
    assert [(row.language, row.kept) for row in actual[: len(cases)]] == list(
        cases.values()
    )
    assert actual[0].confidence == pytest.approx(0.9) and actual[
        1
    ].confidence == pytest.approx(10 / 11)


def test_drops_rejected_documents_and_corrects_labels(spark, toy_profiles):
    rows = [
        (1, GERMAN, "fr", "s"),
        (1, GERMAN, "fr", "s"),
        (1, "123", "de", "s"),
        (None, GERMAN, None, None),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (2, FRENCH, "fr", "s"), (3, GERMAN, "DE-at", "s")])
    )
    filtered_df = filter_identified_documents(
        df, toy_profiles, FusionConfig(wanted=("de",))
    )
    expected = [(1, "de", "s"), (1, "de", "s"), (None, "de", None), (3, "DE-at", "s")]
    assert_same_rows(
        filtered_df,
        [
            (doc_id, GERMAN, lang, source, None, *CONFLICTING_COLUMNS)
            for doc_id, lang, source in expected
        ],
    )


def test_query_covers_pages_and_documents(spark, sample_dir):
    actual = queries.languages(spark, sample_dir).collect()
    assert len(actual) == len(read_rows(sample_dir, "pages")) + len(
        read_rows(sample_dir, "documents")
    )
    assert sum(
        row.kept and row.language == row.declared for row in actual
    ) >= 0.99 * len(actual)


def test_handles_edge_cases_and_empty_input(odd, empty, toy_profiles):
    for train_df in (odd, empty):
        filtered_df = filter_identified_documents(odd, fit_language_profiles(train_df))
        assert_same_rows(
            filtered_df.select("doc_id", "text"),
            [row[:2] for row in make_edge_case_rows()[3:]],
        )
    assert filter_identified_documents(empty, toy_profiles).collect() == []
