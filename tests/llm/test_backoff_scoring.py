import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradmart.llm import queries
from gradmart.llm.backoff_scoring import Smoothing, score_documents
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, read_rows

END = " "


class ReferenceModel:
    """Recursive reference implementation of the n-gram backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.tokens = sum(self.words.values())

    def grams(self, text):
        tokens = (END, *words_of(lowercase_ascii(text)), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return max(self.counts[ngram], 1) / (self.tokens + 1)
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        weight = Smoothing.strength * context_count**Smoothing.growth
        return (
            (self.counts[ngram] + weight * backoff_prob) / (context_count + weight)
            if context_count
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.words.get(ngram[-1], 0) for ngram in self.grams(text)]
        unigram_score = math.fsum(
            math.log10((count + 1) / (self.tokens + len(self.words) + 1))
            for count in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return len(counts), sum(map(bool, counts)), self.tokens, unigram_score, score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_recursive_reference(spark, order):
    rows = make_edge_case_rows() + numbered(
        (generate_text(seed, seed, 12) for seed in range(200)), 100
    )
    model = ReferenceModel([row[1] for row in rows if row[0] and row[0] % 3], order)
    df = with_conflicting_columns(documents(spark, rows))
    scored_df = score_documents(df, F.col("doc_id") % 3 != 0, order, block_bytes=10_000)
    actual_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    )
    assert_same_rows(actual_df, [(row[0], *model.scores(row[1])) for row in rows])


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel([generate_text(seed, seed, 6) for seed in range(20)], 3)
    for context in [(END,), (END, "w1"), ("w1", "w2"), ("new", "w2"), ("w2", "new")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        ) == pytest.approx(1)


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        rows,
        [
            (doc_id, doc_id in held_out_ids, *model.scores(text))
            for doc_id, text in texts.items()
        ],
    )

    score, base_score = (
        sum(row[name] for row in rows if row.held_out)
        for name in ("score", "base_score")
    )
    shuffled = (
        random.Random(0).sample(words, len(words))
        for words in (words_of(texts[i]) for i in held_out_ids)
    )
    assert score > base_score and score > sum(
        model.scores(" ".join(words))[-1] for words in shuffled
    )


def test_handles_empty_training_set(odd, empty):
    scored_df = score_documents(odd, F.lit(False)).select(
        "n_known", "train_tokens", "score", "unigram_score"
    )
    assert_same_rows(scored_df, [(0, 0, 0.0, 0.0)] * len(make_edge_case_rows()))
    assert score_documents(empty, F.lit(True)).isEmpty()
