"""Encode text with a Hugging Face ``tokenizers`` file, caching token IDs per word to avoid repeated calls."""

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scanhouse.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 128

# First bytes of characters that cannot be whitespace: printable ASCII, and all UTF-8 lead bytes
# except those of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:] = True

_PROBE_TEXT = "It's 2 o'clock.\nNew line,  two spaces;\n\n\nof the\tend \n x\r\ny .\n. 12 345 Éé ́ 中文 ΟΔΟΣ ! "


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens, padding or truncation.

    Most tokenizers never emit tokens that span word boundaries. For those, texts are split into words and each
    distinct word's token IDs are stored in a size-bounded cache. Other tokenizers are called on the full text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        # The tokenizer treats whitespace before an added token as trailing whitespace, not as a word prefix.
        self._starts_word = _STARTS_WORD.copy()
        self._starts_word[[token.content.encode()[0] for token in self._added]] = False
        self.cuts_words = self._keeps_words_apart()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text counts, appending ``eos_id`` to each text. Nulls count as empty."""
        if self.cuts_words:
            ids, offsets = self._encode_by_word(texts)
        else:
            id_lists = self._ask(binary_column(*flatten_bytes(texts)))
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy().astype(np.int64)
        return (
            np.insert(ids, offsets[1:], eos_id).astype(TOKEN_ID_DTYPE, copy=False),
            np.diff(offsets) + 1,
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("one, two.")) != 4
        ):
            return False
        if any(
            token.lstrip or token.rstrip or re.search(r"[\s.,]", token.content)
            for token in self._added
        ):
            return False
        ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        return (
            ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_boundaries(data, text_offsets, self._starts_word)
        dict_encoded = pc.dictionary_encode(binary_column(data, word_offsets))
        id_lists = self._recall(dict_encoded.dictionary)
        id_offsets = id_lists.offsets.to_numpy()
        word_idx = dict_encoded.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_idx]
        ids = id_lists.values.to_numpy()[ranges(id_offsets[word_idx], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for the given distinct words, tokenizing and caching any cache misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[cache_hits]] = cache_hits
        new_words = words.filter(is_miss := cache_idx < 0)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._ask(new_words)]),
        )
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [self._ids[:0]]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_batches)


def _word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits at text boundaries, before a space that precedes a word, on both sides of a newline that precedes
    a word, and before a comma or period that follows a lowercase ASCII letter.
    """
    is_word_char = np.append(starts_word[data], False)
    is_word_char[text_offsets] = False
    line_breaks = (data == ord("\n")) & is_word_char[1:]
    is_boundary = np.append((data == ord(" ")) & is_word_char[1:] | line_breaks, False)
    is_boundary[1:] |= line_breaks
    is_boundary[1:-1] |= (
        ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class SharedTokenizer:
    """A tokenizer file (a few megabytes) that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encoder(self) -> TextEncoder:
        """Return the per-process encoder, which is reused across tasks to keep its word cache warm."""
        return _get_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)
