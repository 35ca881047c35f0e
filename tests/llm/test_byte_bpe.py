from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    vocabulary_file,
)
from tillwatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode,
    encode,
    encode_and_decode,
    parse_ranks,
)
from tillwatch.llm.queries import BYTE_RANKS, token_round_trip
from tillwatch.sources.literals import create_literal_df

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    ranks = parse_ranks(vocabulary_file(BYTE_RANKS).read_bytes())
    return Codec(ranks), make_reference_encoder(ranks)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.text("abSt'sl 1.\n\t\x1c\x85\xa0é×ж 語"), min_size=1, max_size=4
    )
)
def test_backtracking_encoder_matches_tiktoken(encoders, texts):
    codec, reference_encode = encoders
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", max_size=40),
)
@example(["aaa"], "aaaa")
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    ranks = BYTE_VOCABULARY | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert Codec(ranks).encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(ranks)(text)
    ]


def test_encodes_million_character_word_in_linear_time():
    ids = Codec(BYTE_VOCABULARY | {b"ab": 256, b"abab": 257, b"ababa": 258}).encode(
        pa.array(["ab" * 500_000])
    )
    assert ids.to_pylist() == [[257] * 250_000]


def test_round_trips_edge_case_rows(spark, encoders):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    ranks_path = vocabulary_file(BYTE_RANKS)
    docs = documents(spark, rows).withColumns({"ids": lit("old"), "decoded": lit(1)})
    actual = [
        (row.doc_id, tuple(row.ids), row.decoded)
        for row in decode(encode(docs, ranks_path), ranks_path).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(encoders[1](text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    single_pass_rows = encode_and_decode(docs, ranks_path).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in single_pass_rows
    ) == Counter(actual)
    assert decode(encode(documents(spark, []), ranks_path), ranks_path).collect() == []


def test_handles_invalid_token_ids_and_malformed_utf8(spark):
    ranks_path = vocabulary_file(BYTE_RANKS)
    invalid_ids_df = create_literal_df(
        spark, [(None,), ([None, -4, 10**6],)], "ids array<int>"
    )
    assert [
        row.decoded.decode() for row in decode(invalid_ids_df, ranks_path).collect()
    ] == ["", "�" * 3]
    # Synthetic bytes that are not valid UTF-8.
    malformed_df = spark.range(1).select(
        lit(b"caf\xc3 \xff\xfe!").cast("string").alias("text")
    )
    assert (
        decode(encode(malformed_df, ranks_path), ranks_path)
        .select("decoded")
        .first()[0]
        == b"caf\xc3 \xff\xfe!"
    )


def test_sample_corpus_digests_match_reference(spark, sample_data, encoders):
    expected = []
    for row in read_parquet_rows(sample_data, "documents"):
        ids = encoders[1](row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(token_round_trip(spark, sample_data).collect()) == sorted(expected)
