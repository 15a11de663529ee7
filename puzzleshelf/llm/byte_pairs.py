"""Encode and decode documents with byte-level BPE, using only a tokenizer JSON file.

Neither operation requires a shuffle. Each task pre-tokenizes a few megabytes of text at a time and
applies the merges once per distinct word.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from puzzleshelf.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    iter_text_slices,
    to_byte_buffer,
)
from puzzleshelf.llm.batches import coalesce_batches
from puzzleshelf.llm.documents import select_and_repartition_texts
from puzzleshelf.llm.encoding import is_byte_level_bpe
from puzzleshelf.llm.rank_arrays import MergeTable, pack_pair_keys

# English contraction suffixes that byte-level BPE splits off when they follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_BLOCK_BYTES = 4 * SLICE_BYTES
_LETTER, _NUMBER, _SPACE, _SIGN, _ADDED = range(5)
_ASCII_CHAR_CLASSES = np.array(
    [
        (
            _LETTER
            if c.isalpha()
            else _NUMBER if c.isdigit() else _SPACE if c.isspace() else _SIGN
        )
        for c in map(int.to_bytes, range(256))
    ],
    np.uint8,
)


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Tokenizer files store printable bytes as themselves and the rest as code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    others = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(others)
    }


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the UTF-8 character that each byte belongs to."""
    classes = _ASCII_CHAR_CLASSES[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = to_binary_array(data[non_ascii], offsets).cast(pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    classes[non_ascii] = np.repeat(
        np.select(masks, [_LETTER, _NUMBER, _SPACE], _SIGN), np.diff(offsets)
    )
    return classes


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the pre-tokenization word boundaries of the texts delimited by ``offsets``.

    Tokens never cross these boundaries. A word is a run of letters, numbers or symbols with an
    optional leading space, a contraction, a run of whitespace, or one of the ``added_spans``.
    """
    classes = _classify_bytes(data)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = True
    for start, end in added_spans:
        classes[start:end], is_hard_boundary[[start, end]] = _ADDED, True
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last character off each whitespace run. If it is a space, it prefixes the next word.
    last_space = np.flatnonzero(
        (classes == _SPACE) & is_word_start[1:] & ~is_hard_boundary[1:]
    )
    is_word_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_word_start[last_space] = True

    apostrophes = np.flatnonzero(
        (data == ord("'")) & is_word_start[:-1] & (classes == _SIGN)
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[data[matches + step] == letter]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


@dataclass(frozen=True, eq=False)
class BytePairCodec:
    """Byte-level BPE codec holding the ``merges``, ``added`` token ids and bytes of each token."""

    merges: MergeTable
    added: dict[bytes, int]
    token_bytes: pa.Array

    @classmethod
    def load(cls, tokenizer_file: str) -> Self:
        """Load a plain byte-level BPE tokenizer from JSON. Other types raise ``ValueError``."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = config["model"]
        alphabet = _byte_alphabet()
        if (
            not is_byte_level_bpe(config)
            or "merges" not in model
            or model.get("ignore_merges")
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        vocab = model["vocab"]
        if not alphabet.keys() <= vocab.keys():
            raise ValueError(f"{tokenizer_file} lacks a token for some bytes.")
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = np.array(merge_ids, np.int32).reshape(-1, 3).T
        byte_ids = np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        )

        def to_bytes(token: str) -> bytes:
            is_in_alphabet = all(char in alphabet for char in token)
            return bytes(map(alphabet.get, token)) if is_in_alphabet else token.encode()

        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        return cls(
            MergeTable(
                byte_ids, pd.Index(pack_pair_keys(left_ids, right_ids)), merged_ids
            ),
            {token.encode(): token_id for token, token_id in added_tokens.items()},
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
        )

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.added:
            return []
        longest_first = sorted(self.added, key=len, reverse=True)
        find = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        return [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in find(data, *span)
        ]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        added_spans = self._added_spans(data, offsets)
        word_offsets = find_word_boundaries(data, offsets, added_spans)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        merged = self.merges.apply(words.dictionary)
        indices = words.indices.to_numpy().copy()
        added_ids = [
            [self.added[data[start:end].tobytes()]] for start, end in added_spans
        ]
        added_positions = np.searchsorted(
            word_offsets, [start for start, _ in added_spans]
        )
        indices[added_positions] = len(merged) + np.arange(len(added_spans))
        ids = pa.concat_arrays([merged, pa.array(added_ids, merged.type)]).take(indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        ends = np.cumsum(
            pc.fill_null(id_lists.value_lengths(), 0).to_numpy(), dtype=np.int64
        )
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self.token_bytes)))
        data, offsets = to_byte_buffer(self.token_bytes.take(ids[valid_indices]))
        texts = to_binary_array(
            data, offsets[np.searchsorted(valid_indices, np.append(0, ends))]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    No special tokens, padding or truncation are applied, regardless of text or word length. Text
    matching an added token, such as ``<|endoftext|>``, is encoded as that token, and identical
    pairs merge left to right. Null and empty texts produce no ids, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows and rows with a null id are preserved. Other columns are ignored,
    and empty input returns no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        for block in coalesce_batches(slices, _BLOCK_BYTES):
            ids = codec.encode_batch(block["text"])
            for rows in iter_text_slices(block["text"]):
                yield pa.record_batch(
                    {"doc_id": block["doc_id"][rows], "ids": ids[rows]}
                )

    # Use mapInArrow because Spark would re-evaluate a scalar UDF for each column derived from ids.
    texts = select_and_repartition_texts(docs, id_column, text_column)
    valid_texts = texts.withColumn("text", make_valid_utf8("text"))
    return valid_texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(
    encoded: DataFrame,
    codec: BytePairCodec,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including added tokens.

    A null or empty list decodes to an empty string, and long lists are not truncated. Null and
    unknown token ids are skipped, and incomplete UTF-8 sequences are replaced with U+FFFD.
    Duplicate rows and rows with a null id are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    df = encoded.select(col(id_column).cast("long"), ids_column).toDF("doc_id", "ids")
    decode_udf = arrow_udf(lambda id_lists: codec.decode_batch(id_lists), "string")
    return df.withColumn("text", decode_udf("ids"))
