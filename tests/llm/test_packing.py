import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gradmart.llm import packing, queries, storage
from gradmart.llm.packing import assemble_sequences, pack_documents
from gradmart.llm.retrieval import Bm25Index
from gradmart.llm.tokenizing import Encoder
from gradmart.session import checkpoint, shared_folder
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    numbered,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def sequences_of(pieces, window_size):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= window_size - piece.offset
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def test_per_word_encoding_matches_full_text_encoding(spark, ids_of):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\0",
        "�",
        "«",
        "—",
        "の",
    ]
    parts += [
        "the",
        "'s",
        "'",
        "ll",
        "é",
        "Ж",
        "😀",
        "12",
        "!",
        "<|endoftext|>",
        "x" * 30,
    ]
    rng = random.Random(0)
    encoder = Encoder(spark, queries.tokenizer_file())
    for _ in range(3):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1_000)),
        ]
        token_ids, bounds = encoder.encode(pa.array(texts))
        assert [
            [*token_ids[a:b].tolist(), 1] for a, b in zip(bounds, bounds[1:])
        ] == list(map(ids_of, texts))


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packs_each_token_once_with_little_padding(spark, sample_dir, ids_of):
    expected = {
        row["doc_id"]: ids_of(row["text"]) for row in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert token_counts.total() > 0.99 * 2048 * len(sequences_of(pieces, 2048))


@pytest.mark.parametrize("shard_bytes", [2**22, 3_000])
def test_neighbours_are_ranked_by_global_bm25_scores(spark, shard_bytes):
    texts = [
        f"{generate_text(n, 10 + n % 20, 30).replace('w', 'abcdef'[n % 6])} {generate_text(n, 5, 9)}"
        for n in range(120)
    ]
    tf = [Counter(words_of(lowercase_ascii(text))) for text in texts]
    doc_freqs = Counter(term for counts in tf for term in counts)
    mean_length = np.mean([counts.total() for counts in tf])
    idf = {
        term: math.log(1 + (len(texts) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }

    def bm25(seed_id, doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * tf[doc_id].total() / mean_length)
        return sum(
            idf[term] * tf[doc_id][term] * 2.2 / (tf[doc_id][term] + length_norm)
            for term in tf[seed_id]
        )

    pieces = pack_documents(
        documents(spark, numbered(texts)), queries.tokenizer_file(), 1, 256, shard_bytes
    ).collect()
    same_topic = []
    for seed, *neighbours in sequences_of(pieces, 256):
        scores = [piece.relevance for piece in neighbours]
        assert seed.relevance is None and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [bm25(seed.doc_id, piece.doc_id) for piece in neighbours]
        )
        same_topic += [piece.doc_id % 6 == seed.doc_id % 6 for piece in neighbours]
    assert np.mean(same_topic) > 0.6


@pytest.mark.parametrize("few_hits", [False, True])
def test_selects_highest_scoring_unused_neighbour_across_shards(
    spark, monkeypatch, few_hits
):
    if few_hits:
        monkeypatch.setattr(packing, "_BATCH_HITS", 1)
    texts = [
        f"{generate_text(n % 90, 8 + n % 15, 1_500)} {generate_text(n % 90, 6, 12)}"
        for n in range(100)
    ]
    term_counts = [Counter(words_of(text)) for text in texts]
    tf = np.array(
        [[counts[term] for counts in term_counts] for term in set().union(*term_counts)]
    )
    doc_freqs = (tf > 0).sum(1, keepdims=True)
    doc_lengths = tf.sum(0)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    bm25 = (tf > 0).T @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )
    bm25[np.equal.outer(texts, texts)] = 0

    pieces = pack_documents(
        documents(spark, numbered(texts)), queries.tokenizer_file(), 1, 128, 1_000
    ).collect()
    sequences = sorted(
        sequences_of(pieces, 128), key=lambda sequence: sequence[0].sequence_id
    )
    unused_ids, is_best = set(range(len(texts))), []
    for seed, *neighbours in sequences:
        unused_ids.discard(seed.doc_id)
        for piece in neighbours:
            unused_ids.discard(piece.doc_id)
            assert piece.relevance == pytest.approx(bm25[seed.doc_id, piece.doc_id])
            best_id = min(
                unused_ids | {piece.doc_id},
                key=lambda doc_id: (-round(bm25[seed.doc_id, doc_id], 9), doc_id),
            )
            is_best.append(piece.doc_id == best_id)
    assert np.mean(is_best) == 1 and not unused_ids
    assert all(
        sum(piece.length for piece in sequence) == 128 for sequence in sequences[:-1]
    )


def test_packs_empty_texts_in_doc_id_order(spark):
    pieces = pack_documents(
        documents(spark, numbered([""] * 21)), queries.tokenizer_file(), 1, 4, 100
    ).collect()
    assert sorted((p.doc_id, p.sequence_id, p.offset) for p in pieces) == [
        (n, *divmod(n, 4)) for n in range(21)
    ]


def test_checkpointed_texts_plus_index_are_smaller_than_raw_texts(
    spark, sample_dir, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_and_retain(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(storage, "checkpoint", checkpoint_and_retain)
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    queries.packed_pieces(spark, sample_dir)
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert (
        0
        < bytes_written
        < sum(len(row["text"].encode()) for row in read_rows(sample_dir, "documents"))
    )


def test_driver_peak_memory_is_below_total_size_of_seed_term_hashes(spark):
    texts = [generate_text(n, 4_000, 50_000) for n in range(200)]
    shards = packing._build_sorted_shards(
        documents(spark, numbered(texts)).select("doc_id", "text"), 2**20
    )
    placements = packing._Packer(
        Bm25Index(shards, Encoder(spark, queries.tokenizer_file())), 2048
    ).places()
    tracemalloc.start()
    try:
        next(placements)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * sum(len(set(words_of(text))) for text in texts)


def test_handles_edge_cases_and_empty_input(odd, empty, ids_of):
    packed_df = pack_documents(
        odd, queries.tokenizer_file(), 1, window=100, shard_bytes=1_000
    )
    pieces = packed_df.collect()
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(actual) == Counter(
        (row[0], *token)
        for row in make_edge_case_rows()
        for token in enumerate(ids_of(row[1]))
    )

    assembled = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, pad_id=7, window=100).collect()
    }
    for sequence in sequences_of(pieces, 100):
        num_tokens = sum(piece.length for piece in sequence)
        padding = b"\7\0\0\0" * (100 - num_tokens) * (num_tokens.bit_count() > 1)
        assert (
            assembled[sequence[0].sequence_id]
            == b"".join(piece.ids for piece in sequence) + padding
        )
    assert pack_documents(empty, queries.tokenizer_file(), 1).collect() == []
