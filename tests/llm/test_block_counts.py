from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gradmart.llm import block_counts
from gradmart.llm.block_counts import Blocks, KeyCounts
from gradmart.llm.words import mix64, segment_sums, split_words
from gradmart.session import checkpoint
from tests.llm.corpus import documents, numbered, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize("fan_out", [512, 4])
def test_blocks_receive_global_counts_at_any_aggregation_depth(
    spark, monkeypatch, fan_out
):
    def count_words(block):
        keys, counts = np.unique(
            split_words(block["text"]).hashes(), return_counts=True
        )
        return {
            0: KeyCounts(keys, counts),
            1: KeyCounts(keys, counts, mix64(keys)),
            2: block["doc_id"].to_numpy(),
        }

    def sum_by_document(block, totals):
        words = split_words(block["text"])
        _, inverse = np.unique(words.hashes(), return_inverse=True)
        by_key, by_label = (
            segment_sums(totals.of(kind)[inverse], words.bounds) for kind in (0, 1)
        )
        return pa.table(
            {"noted_id": totals.of(2), "by_key": by_key, "by_label": by_label}
        )

    monkeypatch.setattr(block_counts, "MAX_FAN_OUT", fan_out)
    rows = numbered(
        f"{generate_text(seed, seed % 40, 900)} everywhere" if seed % 7 else ""
        for seed in range(300)
    )
    blocks = Blocks.at_random(documents(spark, rows), block_bytes=400)
    totals_df = checkpoint(blocks.add_up(count_words))
    assert (
        max(Counter(totals_df.select("sender", "kind").collect()).values()) <= fan_out
    )
    assert (
        max(Counter(totals_df.select("shard", "kind").collect()).values())
        <= 2 * fan_out
    )

    counts = Counter(word for _, text in rows for word in text.split())
    expected = [
        (doc_id, *[sum(counts[word] for word in text.split())] * 2)
        for doc_id, text in rows
    ]
    assert_same_rows(
        blocks.apply(
            sum_by_document, "noted_id long, by_key long, by_label long", totals_df
        ),
        expected,
    )
