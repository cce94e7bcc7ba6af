"""Tokenize text into words on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from scanhouse.llm.arrays import segment_sums, whole

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class WordBatch(NamedTuple):
    """The dictionary-encoded, ASCII-lowercased words of a batch of texts."""

    hashes: np.ndarray
    """A 64-bit hash of each distinct word."""
    tokens: np.ndarray
    """The index into ``hashes`` of each word of each text."""
    lengths: np.ndarray
    """The number of words in each text."""


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    """Split texts into words, treating null as an empty string."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(whole(texts).fill_null("")))
    words = word_lists.flatten()
    lengths = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        lengths = segment_sums(is_word, lengths, np.int64)
    encoded = pc.dictionary_encode(words)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return WordBatch(hashes, encoded.indices.to_numpy(), lengths)
