"""Test jobs on date-partitioned source tables, the recommended layout for large tables."""

import pytest
from pyspark.sql.functions import to_date

from tests.support import assert_matches_definition
from tillwatch import Tables
from tillwatch.loads.weekly_upserts import daily_sales_upsert, incremental_share_shift
from tillwatch.reports.catalogue_work import unlink_events
from tillwatch.reports.store_alerts import new_store_monitor
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.tables import DAY_COLUMNS
from tillwatch.streaming.sales import (
    stream_brand_share_alerts,
    stream_store_daily_sales,
)

DATE_COLUMN_BY_TABLE = {
    "product_sales": "transaction_date_local",
    "fact_daily_product_sales": "sold_on",
    "link_events": "eventdatepst",
}
JOBS = (
    unlink_events,
    new_store_monitor,
    daily_sales_upsert,
    incremental_share_shift,
    stream_brand_share_alerts,
    stream_store_daily_sales,
)


@pytest.fixture(scope="module")
def partitioned_data(spark, messy_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    tables = Tables.in_folder(spark, messy_data)
    for name in SCHEMAS.keys() - DATE_COLUMN_BY_TABLE.keys():
        (data_dir / f"{name}.parquet").symlink_to(messy_data / f"{name}.parquet")
    for name, date_col in DATE_COLUMN_BY_TABLE.items():
        partition_col = DAY_COLUMNS.get(date_col, date_col)
        tables[name].withColumn(partition_col, to_date(date_col)).write.partitionBy(
            partition_col
        ).parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize("job", JOBS)
def test_partitioning_does_not_change_the_result(
    spark, partitioned_data, messy_data, job
):
    assert assert_matches_definition(
        job(spark, partitioned_data), job.__name__, messy_data
    )
