import os
import random
import struct
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from puzzleshelf.llm import queries, rank_arrays
from puzzleshelf.llm.arrays import to_byte_buffer
from puzzleshelf.llm.byte_pairs import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    find_word_boundaries,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *" '\n\t\x1c\x85\xa0　stdmaé日1½!<|😀\x00",
    "re",
    "ve",
    "ll",
    "  ",
    EOS_TOKEN,
    EOS_TOKEN[:6],
    EOS_TOKEN[6:],
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load(queries.tokenizer_file())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_encoding_matches_reference_tokenizer(codec, library, texts):
    encoded = codec.encode_batch(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert codec.decode_batch(encoded).to_pylist() == texts


def test_word_boundaries_match_reference_pre_tokenizer(library):
    characters = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    text = "".join(f"a{c}1{c}!{c}" for c in characters)
    data, offsets = to_byte_buffer(pa.array([text]))
    word_lengths = [
        end - start
        for start, end in pairwise(find_word_boundaries(data, offsets, []).tolist())
    ]
    assert word_lengths == [
        len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


@pytest.mark.parametrize("short_bytes", [0, 400])
def test_array_and_heap_merges_match_reference_tokenizer(
    codec, library, monkeypatch, short_bytes
):
    monkeypatch.setattr(rank_arrays, "SHORT_WORD_BYTES", short_bytes)
    rng = random.Random(0)
    alphabets = ["a", "ab", "etaoin", "=-", "0", "日本é"]
    words = [
        "".join(rng.choices(letters, k=n))
        for letters in alphabets
        for n in range(1, 130, 3)
    ]
    assert codec.encode_batch(pa.array(words)).to_pylist() == [
        reference_token_ids(library, w) for w in words
    ]


def test_handles_edge_case_rows(spark, codec, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, f"It's{EOS_TOKEN} over "),
    ]
    rows += [
        (4, generate_text(0, 200_000, "bb")),
        (5, "a" * 100_000),
        (6, generate_text(1, 9000).replace(" ", "")),
    ]
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), codec), codec
    )
    assert collect_sorted(decoded_df) == sort_rows(
        (i, reference_token_ids(library, text), text or "") for i, text in rows
    )
    # Synthetic input containing invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert collect_sorted(encode_documents(invalid_utf8_df, codec)) == [
        (0, reference_token_ids(library, "a�b"))
    ]


def test_decoding_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(100, 300), 50256, 60000], k=n % 9) for n in range(300)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    rows = enumerate([*id_sequences, None, [None, -1, 64]])
    encoded_df = with_conflicting_columns(
        create_df(spark, "doc_id int, ids array<bigint>", rows)
    )
    decoded_df = decode_documents(encoded_df.withColumn("text", lit("own")), codec)
    assert collect_sorted(decoded_df, "doc_id", "text") == list(
        enumerate([*expected, "", "a"])
    )


def test_handles_empty_input(spark, codec):
    assert (
        collect_sorted(
            decode_documents(encode_documents(documents(spark, []), codec), codec)
        )
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairCodec.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_round_trips(spark, data_dir, library):
    def compute_digests(text: str | None) -> tuple:
        ids = reference_token_ids(library, text)
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = (text or "").encode()
        return len(ids), sha256(id_bytes).hexdigest(), sha256(text_bytes).hexdigest()

    rows = collect_sorted(queries.read_corpus_table(spark, data_dir), "doc_id", "text")
    result_df = queries.byte_pair_round_trip(spark, data_dir)
    assert collect_sorted(result_df) == [
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    ]
