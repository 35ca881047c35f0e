import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_parquet_rows,
    vocabulary_file,
)
from tillwatch.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from tillwatch.llm.packing import assemble_sequences, pack_pieces, tokenized_pieces
from tillwatch.llm.queries import WORD_TOKENIZER, packed_documents
from tillwatch.sources.literals import create_literal_df


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        if not remaining:
            return 0, capacity
        candidates = (
            (solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        )
        return min(
            (bins, load + n) if load + n <= capacity else (bins + 1, n)
            for (bins, load), n in candidates
        )

    return solve(tuple(sorted(lengths)))[0]


def expected_pieces(rows, vocab_name, capacity):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(vocab_name)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def sequence_sizes(packed_rows):
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(3, 30), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=31)
    )
    remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
    assert sum(bins.count for bins in fixed_bins) + optimal_bin_count(
        remaining_lengths, 30
    ) == optimal_bin_count(lengths, 30)


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount([99, 70, 30, 50, 28, 21, 20, 20, 20, 20], minlength=101)
    )
    assert [dict(bins.contents) for bins in fixed_bins] == [
        {99: 1},
        {70: 1, 30: 1},
        {50: 1, 28: 1, 21: 1},
    ]
    assert remaining_counts.sum() == remaining_counts[20] == 4


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=20
        )
        residuals = [
            *(Counter(residuals) - Counter([residual])).elements(),
            residual - length,
        ]
    counts = np.bincount(np.array(lengths, int), minlength=21)
    assert sorted(
        bins.room for bins in best_fit_decreasing(counts) for _ in range(bins.count)
    ) == sorted(residuals)
    packed_lengths = [
        length
        for bins in plan_bins(counts)
        for length, n in bins.contents
        for _ in range(n * bins.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_bin_plan_is_compact_for_billions_of_pieces():
    counts = np.append(0, np.random.default_rng(0).integers(10**6, 10**8, 2048))
    plan = plan_bins(counts)
    assert len(plan) < 10_000
    assert sum(bins.count * (2048 - bins.room) for bins in plan) == counts @ np.arange(
        2049
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_splits_packs_and_assembles_edge_case_rows_losslessly(spark, name, by_word):
    texts = [
        " ".join(random_words(seed, random.Random(seed).randint(1, 40)))
        for seed in range(60)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, "no id"),
        (3, "x"),
        (3, "another text"),
    ]
    pieces_df = tokenized_pieces(
        documents(spark, rows).withColumn("ids", lit(1)),
        vocabulary_file(name),
        64,
        0,
        by_word,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {"offset": lit("old"), "n": lit("own"), "row": lit("own")}
        ),
        64,
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        expected_pieces(rows, name, 64)
    )
    assert max(sequence_sizes(actual)) == 64 and {
        (row.n, row.row) for row in actual
    } == {("own", "own")}
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in actual:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokenized_pieces(documents(spark, []), vocabulary_file(WORD_TOKENIZER))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_packs_sample_corpus_near_optimally(spark, sample_data):
    actual = packed_documents(spark, sample_data).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, WORD_TOKENIZER, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sizes = sequence_sizes(actual)
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * sum(sizes) / 2048 + 1
