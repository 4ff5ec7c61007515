"""Batch tokenization using a byte-level BPE file from the ``tokenizers`` library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradmart.llm.words import (
    Texts,
    sizes_to_offsets,
    byte_strings,
    raw_bytes,
    utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)

# Byte pattern for a plain word: a space, then ASCII and two-byte letters with only single line feeds between them.
_PLAIN_WORD_PATTERN = r"\A [!-~\x80-\xbf\xc3-\xd3]+(\n[!-~\x80-\xbf\xc3-\xd3]+)*\z"
_MAX_PLAIN_WORD_BYTES = 100

# Byte-level pre-tokenization regex, valid only for text without consecutive whitespace.
_PLAIN_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)


class Encoder:
    """Batch encoder that matches the tokenizer exactly on valid UTF-8, treating special tokens as plain text.

    The space before a word always starts a new token, so texts are split there and each distinct word is encoded once.
    Plain words use ``tiktoken``, which applies the same merges three times as fast; all others fall back to the
    original tokenizer. The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        ranks = _merge_ranks(json.loads(definition))
        if not ranks:
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE with ids in the order of its merges."
            )
        self._shared = spark.sparkContext.broadcast(
            {"definition": definition, "ranks": ranks}
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts have no tokens."""
        data, text_offsets = utf8_bytes(texts)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = _IS_WORD_START_BYTE.take(
            data[1:].take(space_positions)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = byte_strings(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = raw_bytes(
            self._loaded().encode_words(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[word_offsets.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def _loaded(self) -> "_WordEncoder":
        # Workers cache broadcast values across tasks, so the vocabulary is loaded only once per worker.
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = _WordEncoder(cache["definition"], cache["ranks"])
        return cache["encoder"]


class _WordEncoder:
    def __init__(self, definition: str, ranks: dict[bytes, int]):
        self.general = Tokenizer.from_str(definition)
        self.general.encode_special_tokens = True
        self.general.no_truncation()
        self.general.no_padding()
        self.plain = tiktoken.Encoding(
            "plain",
            pat_str=_PLAIN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_WORD_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._encode_plain(words.filter(is_plain)),
            self._encode_others(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_plain, stable=True), stable=True)
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words in one call, then split the ids by word using each token's byte length."""
        data, offsets = raw_bytes(words)
        token_ids = self.plain.encode_to_numpy(data.tobytes().decode()).astype(ID_TYPE)
        token_offsets = sizes_to_offsets(self.token_bytes.take(token_ids)).searchsorted(
            offsets
        )
        return byte_strings(token_ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

    def _encode_others(self, words: pa.Array) -> pa.Array:
        ids_per_word = (
            self.general.encode(word.decode(), add_special_tokens=False).ids
            for word in words.to_pylist()
        )
        return pa.array(
            [np.array(token_ids, ID_TYPE).tobytes() for token_ids in ids_per_word],
            pa.large_binary(),
        )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if the tokenizer is not a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or not splits_words
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # Vocabularies store visible bytes as their Latin-1 characters and remap the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 0x100))
    tokens = [*(token for token in model["vocab"] if len(token) == 1), *merged_tokens]
    return {
        token.translate(to_latin1).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
