import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lpad, when

from tests.llm.corpus import shingles_of, split_words
from tests.support import configured, values
from tillwatch.llm.support import graph
from tillwatch.llm.support.numbering import with_row_number
from tillwatch.llm.support.shingles import build_shingle_sets
from tillwatch.llm.support.token_cache import TokenCache
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import SLICE_BYTES, map_batches, iter_slices
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.workspace import written


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉ \n\x0b\x1c", max_size=40), min_size=2, max_size=6
    )
)
def test_words_and_shingles_match_reference_implementation(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    actual = [
        [words.vocabulary[code].decode() for code in row]
        for row in np.split(words.codes, words.bounds[1:-1])
    ]
    assert actual == [split_words(text) for text in texts[1:]]
    shingle_sets = build_shingle_sets(
        words, words.bounds[:-1], np.diff(words.bounds), 5
    )
    assert np.diff(shingle_sets.bounds).tolist() == [
        len(shingles_of(text)) for text in texts[1:]
    ]
    assert len(set(shingle_sets.values)) == len(
        set().union(*map(shingles_of, texts[1:]))
    )


def test_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * (SLICE_BYTES // 3), None] * 10)
    chunks = [texts[row_slice] for row_slice in iter_slices(texts)]
    assert (
        pa.concat_arrays(chunks) == texts
        and max(chunk.nbytes for chunk in chunks) < 1.5 * SLICE_BYTES
    )


def test_token_cache_encodes_each_word_once():
    encoded_words = []
    cache = TokenCache(
        lambda misses: encoded_words.extend(misses)
        or [np.int32(len(word)).tobytes() for word in misses],
        100,
    )
    for _ in range(2):
        ids, bounds = cache.ids(
            [b"a", b"bb", b"ccc"], np.array([2, 0, 1, 0]), np.array([0, 1, 1, 4])
        )
        assert ids.tolist() == [3, 1, 2, 1] and bounds.tolist() == [0, 1, 1, 4]
    assert encoded_words == [b"a", b"bb", b"ccc"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from([bytes([n]) * n for n in range(1, 40)]), max_size=12),
        max_size=12,
    )
)
def test_token_cache_returns_correct_ids_despite_overflow_and_collisions(batches):
    cache = TokenCache(
        lambda misses: [np.array(list(word), "<i4")[:3].tobytes() for word in misses], 8
    )
    for words in map(list, batches):
        ids, _ = cache.ids(words, np.arange(len(words)), np.array([0, len(words)]))
        assert ids.tolist() == [byte for word in words for byte in word[:3]]


def test_row_numbers_are_ordered_when_group_spans_partitions(spark):
    df = spark.range(3000).select(
        when(col("id") % 3 > 0, 1).alias("group"), (col("id") % 7).alias("value")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = values(
            with_row_number(df, "group", ["value"], "place"), "group", "place", "value"
        )
    for group, size in ((1, 2000), (None, 1000)):
        _, row_numbers, ordered_values = zip(
            *(row for row in actual if row[0] == group), strict=True
        )
        assert row_numbers == tuple(range(size)) and list(ordered_values) == sorted(
            ordered_values
        )


def test_connected_components_match_when_edges_span_multiple_tasks(spark, monkeypatch):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges_df = create_literal_df(
        spark, [*zip(chain, chain[1:]), (50, 51), (51, 50)], "unit long, other long"
    )
    expected = [(node, 0) for node in range(1, 40)] + [(51, 50)]
    assert values(graph.components(edges_df, written), "unit", "component") == expected
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 15)
    assert values(graph.components(edges_df, written), "unit", "component") == expected


def test_arrow_batch_size_is_capped_unless_overridden_by_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    texts_df = session.range(0, 3000, numPartitions=1).select(lpad("id", 10_000, "x"))
    assert (
        max(values(map_batches(texts_df, get_batch_sizes, "bytes long"), "bytes"))
        < 3 * SLICE_BYTES
    )
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20m")
    assert (
        max(values(map_batches(texts_df, get_batch_sizes, "bytes long"), "bytes"))
        > 8 * SLICE_BYTES
    )
