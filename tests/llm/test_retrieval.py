from collections import Counter

import numpy as np
import pytest

from gradmart.llm import packing, queries, retrieval
from gradmart.llm.retrieval import TEXT_BITS, Bm25Index
from gradmart.llm.tokenizing import Encoder
from tests.llm.corpus import documents, numbered, generate_text, words_of


def generate_mixed_texts(count):
    """Generate synthetic texts from three vocabularies with a few shared words, plus duplicate, blank and unrelated texts."""
    texts = [
        f"{generate_text(n, 5 + n % 40, 400).replace('w', 'aabc'[n % 4])} {generate_text(n, 1, 30)}"
        for n in range(count)
    ]
    return [
        *texts,
        *texts[::7],
        *[texts[3]] * 12,
        "",
        " ",
        "",
        "unheard",
        "unseen words",
    ]


def build_test_index(spark, texts, shard_bytes):
    """Return a BM25 index over the texts and the internal ID of each text."""
    shards = packing._build_sorted_shards(
        documents(spark, numbered(texts)).select("doc_id", "text"), shard_bytes
    )
    index = Bm25Index(shards, Encoder(spark, queries.tokenizer_file()))
    return index, np.hstack(
        [
            block << TEXT_BITS | np.arange(count)
            for block, count in sorted(index.counts.items())
        ]
    )


def build_block_bitmaps(index, text_ids):
    masks = {
        block: np.isin(block << TEXT_BITS | np.arange(count), text_ids)
        for block, count in index.counts.items()
    }
    return {
        block: np.packbits(mask, bitorder="little") for block, mask in masks.items()
    }


def compute_reference_scores(texts):
    term_counts = [Counter(words_of(text)) for text in texts]
    tf = np.array(
        [[counts[term] for counts in term_counts] for term in set().union(*term_counts)]
    )
    doc_freqs = (tf > 0).sum(1, keepdims=True)
    doc_lengths = tf.sum(0)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    scores = (tf > 0).T @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )
    return np.where(np.equal.outer(texts, texts), 0, scores)


def test_filtered_index_contains_only_available_documents_and_returns_top_k(spark):
    texts = generate_mixed_texts(900)
    (index, text_ids), scores = build_test_index(
        spark, texts, 4_000
    ), compute_reference_scores(texts)
    available_indices = np.flatnonzero(np.arange(len(texts)) % 5 != 2)
    bitmaps = build_block_bitmaps(index, text_ids[available_indices])
    index.narrow(bitmaps)
    indexed_ids = [
        shard.numbers
        for shard in retrieval._iter_shards(index._shards.toArrow().to_batches())
    ]
    assert sorted(np.hstack(indexed_ids)) == list(text_ids[available_indices])
    for top_k in (3, 60, len(texts)):
        for query_idx, (_, hits) in zip(
            available_indices,
            index.search(text_ids[available_indices], bitmaps, top_k),
            strict=True,
        ):
            top_indices = available_indices[
                np.argsort(-scores[query_idx, available_indices].round(9), stable=True)[
                    :top_k
                ]
            ]
            np.testing.assert_array_equal(hits.numbers, text_ids[top_indices])
            np.testing.assert_allclose(hits.scores, scores[query_idx, top_indices])
    index.widen()


def test_duplicate_texts_are_scored_once(spark):
    index, text_ids = build_test_index(
        spark, [generate_text(n % 3, 20, 30) for n in range(60)], 2**20
    )
    query_batch = retrieval._Queries(
        *retrieval._loaded(index._queries_of(text_ids)["queries"][0])
    )
    assert len(query_batch.wordings) == 3
    shards = list(retrieval._iter_shards(index._shards.toArrow().to_batches()))
    shard = retrieval._Shard.merged(shards).only(np.arange(60))
    assert sum(scores.size for scores in shard.scores(query_batch)) == 3 * 3
    (hits,) = query_batch.hits([shard], 60)
    assert np.sort(hits.numbers).tolist() == [text_ids.tolist()] * 60


@pytest.mark.parametrize(
    "texts", [generate_mixed_texts(40), [""] * 4_200], ids=["words", "blanks"]
)
def test_index_filtering_preserves_packed_output_and_unpersists_shards(
    spark, monkeypatch, texts
):
    def collect_packed_rows(narrow_fn):
        monkeypatch.setattr(Bm25Index, "narrow", narrow_fn)
        packed_df = packing.pack_documents(
            documents(spark, numbered(texts)), queries.tokenizer_file(), 1, 700
        )
        return Counter(packed_df.drop("ids").collect())

    def narrow_spy(index, available, original_narrow=Bm25Index.narrow):
        original_narrow(index, available)
        shard_dfs.append(index._shards)

    shard_dfs = []
    monkeypatch.setattr(packing, "_BATCH_SEEDS", 3)
    assert collect_packed_rows(narrow_spy) == collect_packed_rows(
        lambda index, available: None
    )
    assert shard_dfs and not any(df.storageLevel.useDisk for df in shard_dfs)
