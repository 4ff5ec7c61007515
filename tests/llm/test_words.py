import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradmart.llm.words import split_words, text_slices, window_hashes
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x0b\0é😀 ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["unseen", *texts])[1:])
    expected = list(map(words_of, texts))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )
    assert words.joined(np.ones(len(flat_words), bool)).to_pylist() == list(
        map(" ".join, expected)
    )


@given(st.text("ab", max_size=80), st.integers(1, 40))
@settings(deadline=None)
def test_hashes_match_iff_windows_are_equal(letters, window_size):
    windows = [
        letters[start : start + window_size]
        for start in range(len(letters) - window_size + 1)
    ]
    hashes = window_hashes(
        split_words(pa.array([" ".join(letters)])).hashes(), window_size
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_text_slices_split_on_row_boundaries():
    batch = pa.record_batch({"text": [None, "a" * 2**20, "", "b" * 2**19, "c"]})
    slices = list(text_slices([batch, batch[:0]]))
    assert len(slices) == 3 and pa.concat_batches(slices) == batch
