"""Compare each operator with a brute-force reference implementation on random data with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    floor,
    lit,
    repeat,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    configured,
    get_executed_plan,
    parse_date,
    values,
)
from tillwatch.functions.columns import sums
from tillwatch.operators import sequences
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import (
    aggregate_with_lookup,
    broadcast_if_small,
    fits_broadcast,
    flag_matching_keys,
    prefilter_lookup,
    salted_join,
)
from tillwatch.operators.lists import collect_sorted_ids, collect_id_pages
from tillwatch.operators.partners import find_cooccurrences
from tillwatch.operators.ranking import rank_descending
from tillwatch.operators.sampling import sample_rows, sample_stratified
from tillwatch.sources.literals import create_literal_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def reference_components(edges):
    """Map each node to the smallest ID in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def random_events(seed, count=300):
    rng = random.Random(seed)
    timestamps = (
        parse_timestamp("2024-03-09") + timedelta(minutes=15 * rng.randrange(400))
        for _ in range(count)
    )
    return [
        (
            rng.choice([1, 1, 1, 2, 3]),
            ts + timedelta(microseconds=rng.choice([0, 0, 1])),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = [
        (number, name)
        for number in (None, -(2**63), -1, 0, 2**63 - 1)
        for name in (None, "", "a")
    ]
    df = create_literal_df(spark, keys * 2, "number bigint, name string")
    lookup_rows = [(*key, n) for n, key in enumerate(keys[::2] * 2)]
    lookup_df = create_literal_df(
        spark, lookup_rows, "number bigint, name string, n int"
    )
    join_keys = ["number", "name"]
    assert_same_rows(
        salted_join(df, lookup_df, join_keys, how).collect(),
        df.join(lookup_df, join_keys, how).collect(),
    )


@pytest.mark.parametrize(
    ("kind", "hot_key"), [("bigint", 7), ("string", 7), ("bigint", None)]
)
def test_salted_join_distributes_hot_key_when_joining_to_aggregate(
    spark, kind, hot_key
):
    skewed_key = (
        when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000).cast(kind)
    )
    df = spark.range(60_000, numPartitions=16).select(
        skewed_key.alias("key"), xxhash64("id").alias("load")
    )
    with configured(spark, SMALL_PARTITIONS_CONF):
        joined_df = salted_join(df, df.groupBy("key").count(), "key", "left")
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("load"), F.max("count")
        )
        partition_sizes = [partition.rows for partition in partition_stats_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


@pytest.mark.parametrize("spread_by", [(), ("id",)])
def test_null_keys_are_distributed_without_aqe_and_never_match(spark, spread_by):
    df = spark.range(30_000, numPartitions=30).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    # The last two keys deliberately collide with the surrogate values used to shuffle null keys.
    keys = array(
        "id",
        lit(None),
        *(
            bitwise_not(xxhash64(col("id").cast(data_type)))
            for data_type in ("int", "long")
        ),
    )
    lookup_df = spark.range(100).select(
        explode(keys).alias("key"), col("id").alias("found")
    )
    with configured(
        spark, {**SMALL_PARTITIONS_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_rows = (
            salted_join(df, lookup_df, "key", "left", spread_by)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in joined_rows).values()) < 2500
    expected_df = df.join(lookup_df, "key", "left").select("id", "key", "found")
    assert_same_rows([row[:3] for row in joined_rows], expected_df.collect())


@pytest.mark.parametrize(("limit", "broadcast"), [(200_000, True), (100_000, False)])
def test_broadcast_depends_on_measured_bytes(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr("tillwatch.operators.joins.BROADCAST_LIMIT_BYTES", limit)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("é"), 500))
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(spark.range(1000), broadcast_if_small(lookup_df), "id")
        assert len(joined_df.collect()) == 100
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast


def test_fits_broadcast_rejects_large_or_unknown_size(spark):
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")
    assert fits_broadcast(spark.range(10))
    assert not any(
        map(
            fits_broadcast,
            [
                spark.range(10**12),
                unknown_size_df,
                unknown_size_df.join(unknown_size_df, "id"),
            ],
        )
    )


@pytest.mark.parametrize(("limit", "rows_left"), [(1000, 3), (0, 50)])
def test_lookup_is_prefiltered_only_when_keys_can_be_broadcast(
    spark, monkeypatch, limit, rows_left
):
    monkeypatch.setattr("tillwatch.operators.joins.BROADCAST_LIMIT_BYTES", limit)
    keys_df = create_literal_df(
        spark, [(key,) for key in (1, 1, 2, 3, 99, None)], "id bigint"
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert prefilter_lookup(spark.range(50), keys_df).count() == rows_left


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_lookups_return_same_rows_with_and_without_broadcast(spark, conf):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", None), (3, None, 7), (None, "a", 1)]
    df = create_literal_df(spark, rows, "key bigint, name string, amount bigint")
    lookup_df = create_literal_df(
        spark, [(1, "x"), (2, "x"), (None, "y")], "key bigint, label string"
    )
    with configured(spark, conf):
        totals_df = aggregate_with_lookup(
            df, lookup_df, "key", ["name"], sums("amount"), "left"
        )
        flagged_df = flag_matching_keys(df, lookup_df.union(lookup_df), "key", "listed")
        assert_same_rows(
            totals_df.collect(), [("a", "x", 10), (None, None, 7), ("a", None, 1)]
        )
        assert values(flagged_df, "key", "listed") == [
            (1, True),
            (1, True),
            (2, True),
            (3, False),
            (None, False),
        ]
    assert ("Broadcast" in get_executed_plan(totals_df)) == (conf != NO_BROADCAST_CONF)


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, spoke) for spoke in range(4000, 4300)),
        (-1, -2),
        (-2, -1),
    ]
    edges_df = create_literal_df(
        spark,
        [*edges, (9000, 9000), (9001, None), (None, None)],
        "one bigint, other bigint",
    )
    assert dict(connected_components(edges_df).collect()) == reference_components(edges)


@pytest.mark.parametrize("spelled_out", [2, 16, 1000])
def test_cooccurrences_are_exact_for_any_enumeration_threshold(spark, spelled_out):
    rng = random.Random(spelled_out)
    rows = [(rng.randrange(60), rng.randrange(90)) for _ in range(260)]
    rows += [
        (100 + group, member)
        for group in range(3)
        for member in rng.sample(range(90), 55)
    ]
    rows += [(group, 0) for group in range(60)]
    members_by_group = defaultdict(set)
    for group, member in rows:
        members_by_group[group].add(member)
    pair_counts = Counter(
        pair
        for members in members_by_group.values()
        for pair in combinations(sorted(members), 2)
    )
    expected_pairs = {
        pair for pair, group_count in pair_counts.items() if group_count > 1
    }

    df = create_literal_df(
        spark, [*rows, (None, 1), (None, 2), (1, None)], "holder bigint, member bigint"
    )
    result = find_cooccurrences(df, "holder", "member", spelled_out)
    edges = {tuple(sorted(edge)) for edge in result.links.collect()}
    assert dict(result.counts.collect()) == Counter(
        member for pair in expected_pairs for member in pair
    )
    assert edges <= expected_pairs and reference_components(
        edges
    ) == reference_components(expected_pairs)


def test_cooccurrences_avoid_pair_explosion_for_two_identical_large_groups(spark):
    df = spark.range(100_000).select(
        (col("id") % 2).alias("holder"), shiftright("id", 1).alias("member")
    )
    result = find_cooccurrences(df, "holder", "member")
    assert values(result.counts.groupBy("partners").count(), "partners", "count") == [
        (49_999, 50_000)
    ]
    assert result.links.count() <= 50_000


def test_cooccurrence_counts_are_exact_for_large_overlapping_groups(spark):
    group_masks = np.random.default_rng(0).integers(0, 2**14, 20_000)
    rows = [
        (group, member << 40)
        for member, mask in enumerate(group_masks)
        for group in range(14)
        if mask >> group & 1
    ]
    result = find_cooccurrences(
        create_literal_df(spark, rows, "holder bigint, member bigint"),
        "holder",
        "member",
    )
    expected = {
        member << 40: (np.bitwise_count(group_masks & mask) > 1).sum() - 1
        for member, mask in enumerate(group_masks)
    }
    assert dict(result.counts.collect()) == {
        member: count for member, count in expected.items() if count > 0
    }


def test_rank_handles_ties_nulls_and_high_precision_decimals(spark):
    rng = random.Random(1)
    large_amount = Decimal(10**20)
    amounts = [
        None,
        large_amount,
        large_amount + Decimal("0.0001"),
        -large_amount,
        *(Decimal(n) / 10_000 for n in range(-20, 20)),
    ]
    rows = [(rng.choice("aaab"), rng.choice(amounts)) for _ in range(400)]

    def reference_rank(group, amount):
        group_amounts = [
            other for name, other in rows if name == group and other is not None
        ]
        return 1 + sum(amount is None or other > amount for other in group_amounts)

    ranked_df = rank_descending(
        create_literal_df(spark, rows, "name string, amount decimal(38,4)"),
        ["name"],
        "amount",
        "rank",
    )
    assert_same_rows(
        ranked_df.collect(),
        [
            (name, a if a is None else round(a, 4), reference_rank(name, a))
            for name, a in rows
        ],
    )


def test_id_lists_are_complete_and_sorted_across_pages(spark):
    ids = [2**62, 65_536, 65_535, 7, 7, 0, -1, -65_537]
    df = create_literal_df(
        spark, [("a", row_id) for row_id in ids] + [(None, 3)], "name string, id bigint"
    )
    assert dict(collect_sorted_ids(df, ["name"], "id").collect()) == {
        "a": sorted(ids),
        None: [3],
    }
    assert collect_id_pages(df, ["name"], "id").count() == 6


def test_sample_is_uniform_deterministic_and_independent_of_partitioning(spark):
    sampled_ids = values(
        sample_rows(spark.range(5000, numPartitions=7), "id", 100, "seed"), "id"
    )
    assert len(set(sampled_ids)) == 100
    assert 35 <= sum(row_id < 2500 for row_id in sampled_ids) <= 65
    assert sampled_ids == values(
        sample_rows(spark.range(5000, numPartitions=1), "id", 100, "seed"), "id"
    )
    assert (
        len(
            set(sampled_ids)
            & set(values(sample_rows(spark.range(5000), "id", 100, "other"), "id"))
        )
        < 15
    )
    assert values(sample_rows(spark.range(3), "id", 100, "seed"), "id") == [0, 1, 2]


def test_small_and_null_strata_are_sampled_with_weights(spark):
    stratum = when(col("id") < 3, "small").when(col("id") < 1003, "large")
    sample_df = sample_stratified(
        spark.range(1028).withColumn("stratum", stratum), "id", "stratum", 10, "seed"
    )
    assert Counter(values(sample_df, "stratum", "stratum_size", "sample_weight")) == {
        ("small", 3, 1.0): 3,
        ("large", 1000, 100.0): 10,
        (None, 25, 2.5): 10,
    }


@pytest.mark.parametrize("hot_from", [1, 200, 1000])
def test_cumulative_aggregates_are_independent_of_hot_key_threshold(spark, hot_from):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2]), step, rng.choice([None, None, *range(50)]))
        for step in range(200)
    ]
    expected = [
        (
            key,
            step,
            amount,
            sum(a for k, s, a in rows if k == key and s < step and a is not None),
            min(
                (a for k, s, a in rows if k == key and s > step and a is not None),
                default=None,
            ),
        )
        for key, step, amount in rows
    ]
    result_df = sequences.add_cumulative_aggregates(
        create_literal_df(spark, rows * 2, "key bigint, step bigint, amount bigint"),
        ["key"],
        floor(col("step") / 7) * 300 - 2000,
        ["step"],
        sum_before={"before": col("amount")},
        min_after={"after": col("amount")},
        hot_from=hot_from,
    )
    assert_same_rows(result_df.collect(), expected)


def test_followed_within_excludes_start_and_includes_end(spark):
    events = random_events(1)
    follow_up_events = random_events(2)
    horizon = timedelta(hours=1)
    dfs = (
        create_literal_df(spark, rows, "key bigint, time timestamp_ntz")
        for rows in (events, follow_up_events)
    )
    expected = [
        (key, ts, any(k == key and ts < t <= ts + horizon for k, t in follow_up_events))
        for key, ts in events
    ]
    assert_same_rows(
        sequences.flag_followed_within(
            *dfs, ["key"], "time", horizon, "followed"
        ).collect(),
        expected,
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    events = random_events(3)
    gap = timedelta(minutes=30)
    expected = []
    for key, ts in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])
    events_df = create_literal_df(
        spark, events, "key bigint, time timestamp_ntz"
    ).withColumn("events", lit(1))
    assert_same_rows(
        sequences.sessionize(events_df, ["key"], "time", gap, sums("events")).collect(),
        expected,
    )


def test_missing_days_are_filled_with_nulls(spark):
    rows = [
        ("a", parse_date("2024-02-28"), 1),
        ("a", parse_date("2024-03-01"), 2),
        ("b", parse_date("2024-03-05"), 3),
    ]
    daily_df = create_literal_df(spark, rows, "key string, day date, amount int")
    filled_df = sequences.fill_missing_days(
        daily_df, ["key"], "day", through=parse_date("2024-03-02")
    )
    assert_same_rows(
        filled_df.collect(),
        [
            *rows,
            ("a", parse_date("2024-02-29"), None),
            ("a", parse_date("2024-03-02"), None),
        ],
    )
