"""Tokenise a batch of texts into words and hash them, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from puzzleshelf.llm.arrays import hash_spans, to_byte_buffer


class Words(NamedTuple):
    """The words of a batch in order, as byte spans in ``data`` with source row indices in ``rows``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        return hash_spans(self.data, self.starts, np.minimum(self.lengths, stem_bytes))


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is a word.

    Outside ASCII, Latin-1 symbols and general and CJK punctuation are delimiters; every other
    character counts as a letter.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )

    lead_offsets = np.flatnonzero(data >= 0xC2)
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    symbols = lead_offsets[first_byte == 0xC2]
    punctuation = lead_offsets[
        (first_byte == 0xE2) & (second_byte <= 0x81)
        | (first_byte == 0xE3) & (second_byte == 0x80)
    ]
    ideographs = lead_offsets[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
    in_word[symbols[:, None] + np.arange(2)] = False
    in_word[punctuation[:, None] + np.arange(3)] = False

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[np.concatenate([offsets, ideographs, ideographs + 3])] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        data, starts, ends - starts, np.repeat(np.arange(len(texts)), word_counts)
    )
