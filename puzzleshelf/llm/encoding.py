"""Encode batches of texts with a tokenizer file, calling the tokenizer once per distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from puzzleshelf.llm.arrays import to_binary_array, hash_spans, to_byte_buffer

_IDS = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 12 << 20
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 128


def is_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, with no tokens across word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Produces the same ids as the tokenizer, without adding special tokens, padding or truncating.

    For byte-level BPE, texts are split at boundaries that no token can cross, and the ids of each
    distinct piece are kept in a size-bounded cache. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_pieces = is_byte_level_bpe(config)
        # Cached pieces and their token ids, plus their cache indices sorted by hash.
        self.pieces = pa.array([b""])
        self.piece_ids = pa.array([[]], _IDS)
        self.hashes = np.zeros(1, np.uint64)
        self.numbers = np.zeros(1, np.int32)

        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.may_open_piece = np.zeros(256, bool)
        self.may_open_piece[list(b'\t\n\r !"#$%&)*,.:;?')] = True
        for token in config["added_tokens"]:
            self.token_bytes[token["id"]] = len(token["content"].encode())
            self.may_open_piece[list(token["content"].encode())] = False

    def _may_cut(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag safe split points: whitespace after non-whitespace or punctuation after a letter."""
        current = data[positions]
        prev1, prev2, prev3 = (data.take(positions - n, mode="clip") for n in (1, 2, 3))
        # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
        after_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
        # Characters with lead byte C3 are letters, except the multiplication and division signs.
        after_letter = ((prev1 | 0x20) - np.uint8(ord("a")) < 26) | (
            (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
        )
        return self.may_open_piece[current] & np.where(
            current <= 0x20, ~after_space, after_letter
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _IDS)]
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = (
                texts[start : start + _STRINGS_PER_CALL].cast(pa.string()).to_pylist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(encoded)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating them at safe split points to reduce per-call overhead."""
        data, offsets = to_byte_buffer(pieces)
        starts_string = ~self._may_cut(data, offsets[:-1])
        starts_string[::_PIECES_PER_STRING] = True
        ids = self._encode_whole(
            to_binary_array(data, offsets[np.append(starts_string, True)])
        ).flatten()
        token_offsets = np.append(0, np.cumsum(self.token_bytes[ids.to_numpy()]))
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids, _IDS
        )

    def _ids_of_distinct(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pieces)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        indices = np.empty(len(pieces), np.int32)
        slots = np.searchsorted(self.hashes, hashes[order])
        indices[order] = self.numbers.take(slots, mode="clip")
        is_miss = pc.not_equal(self.pieces.take(indices), pieces).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        slots = slots[is_miss[order]]

        indices[misses] = len(self.pieces) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.piece_ids, self._encode_pieces(pieces.take(misses))]
        )
        if self.pieces.nbytes < _MAX_CACHE_BYTES:
            self.pieces, self.piece_ids = (
                pa.concat_arrays([self.pieces, pieces.take(misses)]),
                ids,
            )
            self.hashes = np.insert(self.hashes, slots, hashes[misses])
            self.numbers = np.insert(self.numbers, slots, indices[misses])
        return ids.take(indices)

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text with ``eos_id`` appended. Null is treated as empty."""
        data, text_offsets = to_byte_buffer(texts)
        if self.by_pieces:
            is_piece_start = np.append(self.may_open_piece[data], False)
            positions = np.flatnonzero(is_piece_start)
            is_piece_start[positions] = self._may_cut(data, positions)
            is_piece_start[text_offsets] = True
            piece_offsets = np.flatnonzero(is_piece_start)
            pieces = to_binary_array(data, piece_offsets).dictionary_encode()
            encoded = self._ids_of_distinct(pieces.dictionary).take(pieces.indices)
            id_offsets = encoded.offsets.to_numpy()[
                np.searchsorted(piece_offsets, text_offsets)
            ]
        else:
            encoded = self._encode_whole(to_binary_array(data, text_offsets))
            id_offsets = encoded.offsets.to_numpy()
        ids_with_eos = np.insert(encoded.flatten().to_numpy(), id_offsets[1:], eos_id)
        return pa.ListArray.from_arrays(
            id_offsets + np.arange(len(id_offsets)), ids_with_eos, _IDS
        )
