"""Test secret detection and redaction. All keys, tokens and passwords here are fake and grant no access."""

import hashlib
import random
import re
import string

import pytest

from gradmart.llm import queries
from gradmart.llm.secret_scan import (
    fit_randomness_model,
    labelled_tokens,
    redact_secrets,
    scan_secrets,
)
from tests.cluster import get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    numbered,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, read_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_randomness_model(labelled_tokens(queries.read_table(spark, sample_dir)))


def collect_secret_spans(spark, model, texts):
    rows = scan_secrets(documents(spark, numbered(texts)), model).collect()
    return [list(map(tuple, row.spans)) for row in sorted(rows)]


def test_pattern_spans_match_reference_regexes(spark, model):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    parts += ["AKIA", "EXAMPLE0", "0123456789ab", "token=", "secret: '", "x.y/z"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "token=token = abcdef",
        "token=abcdef " * 3_000,
    ]
    actual = collect_secret_spans(spark, model, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == list(map(plain_spans, texts))


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters[:26] + digits,
        letters[26:] + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    words = "get user account settings max buffer size http request handler factory query json index worker".split()
    styles = [
        "_".join,
        "-".join,
        "/".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    styles += [
        lambda parts: "_".join(parts).upper(),
        lambda parts: "_".join(parts) + "_2024",
    ]
    identifiers = [
        style(rng.sample(words, 4)) for style in styles for _ in range(60)
    ] + ["4000000000000002"]
    actual = collect_secret_spans(
        spark, model, [f"é {token}." for token in keys + identifiers]
    )
    true_positives = [
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual)
    ]
    assert sum(true_positives) >= 0.95 * len(keys) and sum(
        map(bool, actual[len(keys) :])
    ) <= 0.01 * len(identifiers)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'😀 token = "x-{"ab12" * 6}-y" end': '😀 token = "[SECRET]" end',
        f"{'a' * 24} é {'b' * 24}": "[SECRET] é [SECRET]",
        "key q8Zr3Lw0Xv7Tn2Kd9Bm4Hs6Pj1Yc here": "key [SECRET] here",
        f"﻿a {'a' * 24}﻿": "﻿a [SECRET]﻿",
        "token = short": "token = short",
    }
    redacted_df = redact_secrets(documents(spark, numbered(cases)), model)
    assert_same_rows(redacted_df.select("doc_id", "text"), numbered(cases.values()))
    assert "Python" not in get_physical_plan(redacted_df)


def test_query_detects_exactly_the_injected_secrets(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = plain_spans(row["text"])
        pattern_spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, _, _ in REFERENCE_RULES
        )
        all_spans_str = re.sub(r"hex(:\d+:\d+)", r"hex\1,random\1", pattern_spans_str)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(pattern_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        "😀 My_PassWord' : 'abcdef' token=short": (1, 0, 0, "assign:5:24"),
        f"api_key={'a' * 24}": (1, 0, 1, "assign:0:32,hex:8:32"),
        f"é secret = AKIA{'A' * 16}": (1, 1, 0, "assign:2:31,access:11:31"),
        None: (0, 0, 0, ""),
    }
    documents(spark, numbered(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, *case[:3], hashlib.sha256(case[3].encode()).hexdigest())
        for n, case in enumerate(cases.values())
    ]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)).drop("spans"), expected
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    for training_df in (odd, empty):
        fitted_model = fit_randomness_model(labelled_tokens(training_df))
        assert_same_rows(
            redact_secrets(odd, fitted_model),
            [(*row, None, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()],
        )
        assert scan_secrets(empty, fitted_model).collect() == []
