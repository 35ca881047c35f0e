from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, to_date

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    configured,
    csv_records,
    get_file_mtimes,
    get_executed_plan,
    parse_date,
    values,
)
from tillwatch import Tables
from tillwatch.functions.columns import sums
from tillwatch.sources import upsert
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import list_dir
from tillwatch.sources.files import exists
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.parquet_tables import overwrite_date_partitions
from tillwatch.sources.schemas import SCHEMAS, SchemaError
from tillwatch.sources.upsert import (
    MergeOnReadTable,
    Partitioning,
    UpsertTable,
    merge_by_aggregation,
)
from tillwatch.sources.workspace import checkpoint, scratch, get_shared_folder, written

# Synthetic strings that a CSV writer or reader is likely to mishandle.
EDGE_CASE_TEXTS = [
    *[
        'a,"b"',
        '"',
        '""',
        '","',
        "\\",
        '\\"',
        "a\\",
        "a\\,b",
        "\n",
        "\r",
        "a\r\nb",
        "a\n\nb\r",
        " a ",
        " ",
        "\ta\t",
    ],
    *["NULL", "N/A", "\\N", "#a", "text", "\x00a\x00", "﻿a", "é🌿 ", "long, " * 20_000],
]


def test_schema_error_names_the_table_and_invalid_columns(spark):
    stores_df = create_literal_df(
        spark, [], "store_id bigint, state string, active boolean, date_created date"
    )
    with pytest.raises(
        SchemaError,
        match="stores: column company_id is missing; column active is boolean, not int",
    ):
        Tables.of(stores=stores_df)["stores"]


def test_schema_validation_ignores_extra_columns_column_order_and_case(spark):
    raw_df = create_literal_df(
        spark, [("Acme", 1, 7)], "NAME string, extra int, Brand_Id bigint"
    )
    brands_df = Tables.of(brands=raw_df)["brands"]
    assert [row.asDict() for row in brands_df.collect()] == [
        {"brand_id": 7, "name": "Acme"}
    ]


def test_reads_tables_from_catalog(spark):
    create_literal_df(
        spark, [(7, "Acme")], SCHEMAS["brands"]
    ).createOrReplaceGlobalTempView("brands")
    assert values(Tables.in_catalog(spark, "global_temp")["brands"], "name") == ["Acme"]


def test_date_range_read_prunes_sale_date_partitions(spark, messy_data, tmp_path):
    lines_df = Tables.in_folder(spark, messy_data)["product_sales"]
    dated_df = lines_df.withColumn("sale_date", to_date("transaction_date_local"))
    dated_df.write.partitionBy("sale_date").parquet(
        str(tmp_path / "product_sales.parquet")
    )
    start_date = parse_date("2024-06-23")
    end_date = parse_date("2024-06-24")
    result_df = Tables.in_folder(spark, tmp_path).lines_dated(start_date, end_date)
    assert_same_rows(
        result_df.collect(),
        dated_df.filter(dated_df.sale_date.between(start_date, end_date))
        .drop("sale_date")
        .collect(),
    )
    assert "PartitionFilters: [isnotnull(sale_date" in get_executed_plan(result_df)


def test_csv_round_trips_edge_case_text_for_spark_and_other_readers(spark, tmp_path):
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_literal_df(spark, rows, "text string, n int, last string")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema).collect(), df.collect()
    )
    assert Counter(
        record["last"] for record in csv_records(tmp_path / "out")
    ) == Counter(EDGE_CASE_TEXTS)


def test_csv_preserves_timestamp_ntz_and_reads_empty_string_as_null(spark, tmp_path):
    dst_gap_timestamp = parse_timestamp("2024-03-10 02:30:00.000001")
    schema = "time timestamp_ntz, text string"
    write_csv(
        create_literal_df(spark, [(dst_gap_timestamp, ""), (None, None)], schema),
        str(tmp_path / "out"),
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual_rows = read_csv(spark, str(tmp_path / "out"), schema).collect()
    assert_same_rows(actual_rows, [(dst_gap_timestamp, None), (None, None)])


def test_partition_overwrite_clears_target_dates_without_rows_and_preserves_other_dates(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    schema = "day date, n int"
    days = [parse_date(f"2024-01-0{day}") for day in (1, 2, 3)]
    overwrite_date_partitions(
        create_literal_df(spark, [(day, 1) for day in days], schema), path, "day", days
    )
    assert values(
        overwrite_date_partitions(
            create_literal_df(spark, [(days[2], 2)], schema), path, "day", days[1:]
        ),
        "n",
    ) == [2]
    assert values(spark.read.parquet(path), "day", "n") == [(days[0], 1), (days[2], 2)]


def test_checkpoint_writes_to_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
    entries_before = set(list_dir(spark, get_shared_folder(spark)))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(list_dir(spark, get_shared_folder(spark))) - entries_before
    assert values(checkpointed_df, "id") == [0, 1, 2]


def test_checkpoint_survives_loss_of_cached_blocks_and_shuffle_output(spark):
    checkpointed_df = checkpoint(spark.range(100).groupBy(col("id") % 2).count())
    spark_env = spark._jsc.sc().env()
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(checkpointed_df, "count") == [50, 50]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


class TestUpsertTable:
    SCHEMA = "key int, amount bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return UpsertTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            Partitioning("tens", floor(col("key") / 10)),
        )

    @pytest.fixture
    def add(self, spark, table):
        merge = merge_by_aggregation(["key"], [F.sum("amount").alias("amount")])
        return lambda batch_id, amounts: table.upsert(
            create_literal_df(spark, amounts.items(), self.SCHEMA), merge, batch_id
        )

    def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
        self, table, add, tmp_path
    ):
        assert table.read().isEmpty()
        add(0, {1: 1, 11: 1})
        mtimes_before = get_file_mtimes(tmp_path / "rows" / "tens=1")
        for batch_id, amounts in [
            (1, {1: 5, 21: 5}),
            (1, {1: 5, 21: 5}),
            (0, {1: 1, 11: 1}),
            (2, {}),
        ]:
            add(batch_id, amounts)
        assert dict(table.read().collect()) == {1: 6, 11: 1, 21: 5}
        assert (
            mtimes_before
            and get_file_mtimes(tmp_path / "rows" / "tens=1") == mtimes_before
        )

    @pytest.mark.parametrize("step", ["write_table", "write_text"])
    @pytest.mark.parametrize("survived", [0, 1, 2])
    def test_retry_completes_batch_after_failure_at_any_write(
        self, table, add, monkeypatch, step, survived
    ):
        original_write, calls = getattr(upsert, step), []

        def failing_write(*args, **kwargs):
            calls.append(args)
            if len(calls) == survived + 1:
                raise OSError("lost the file system")
            original_write(*args, **kwargs)

        def upsert_batches():
            add(0, {1: 1, 11: 1})
            add(1, {1: 5, 21: 5})

        monkeypatch.setattr(upsert, step, failing_write)
        with pytest.raises(OSError):
            upsert_batches()
        upsert_batches()
        assert dict(table.read().collect()) == {1: 6, 11: 1, 21: 5}


def test_merge_on_read_table_applies_each_batch_once_and_compacts_layers(
    spark, tmp_path
):
    schema = "key bigint, amount bigint"
    table = MergeOnReadTable(
        spark, str(tmp_path), schema, lambda df: df.groupBy("key").agg(*sums("amount"))
    )
    assert table.read().isEmpty()
    for batch_id in sorted([*range(1, 17)] * 2):
        table.upsert(
            create_literal_df(spark, [(0, 1), (batch_id, batch_id)], schema), batch_id
        )
    assert dict(table.read().collect()) == {
        0: 16,
        **{batch_id: batch_id for batch_id in range(1, 17)},
    }
    assert len(list((tmp_path / "layers").iterdir())) <= 5


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        durable_df = written(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert (
        scratch_files
        and not any(exists(spark, path) for path in scratch_files)
        and durable_df.count() == 5
    )
