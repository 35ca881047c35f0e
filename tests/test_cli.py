import json
from pathlib import Path

import pytest

from tests.rows import ACME_SHARE_GAIN_ROWS, TWO_BRANDS
from tests.support import append_rows, csv_records
from tillwatch import AlertRule, Settings, StoreThresholds
from tillwatch.cli import main
from tillwatch.jobs import discover_jobs, get_job_description


def run(*args):
    return main(list(map(str, args)))


def test_job_uses_given_run_date_and_settings(spark, tables, tmp_path):
    source = tables(
        dim_product=TWO_BRANDS, fact_daily_product_sales=ACME_SHARE_GAIN_ROWS
    )
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"house_brand": "Birch"}))
    options = [
        "--source",
        source,
        "--run-date",
        "2024-07-08",
        "--settings",
        settings_path,
    ]
    assert (
        run("brand_period_compare", *options, "--result", tmp_path, "--format", "csv")
        == 0
    )
    records = csv_records(tmp_path / "brand_period_compare")
    assert [(record["brand"], record["status"]) for record in records] == [
        ("Acme", "exited")
    ]


def test_batch_exits_nonzero_until_all_reports_succeed(
    spark, empty_data, tmp_path, capsys
):
    append_rows(tmp_path / "incomplete", "dim_product", TWO_BRANDS)
    append_rows(
        tmp_path / "incomplete", "fact_daily_product_sales", ACME_SHARE_GAIN_ROWS
    )
    batch_args = [
        "weekly_monitoring_batch",
        "--run-date",
        "2024-07-01",
        "--output",
        tmp_path,
    ]
    assert run(*batch_args, "--source", tmp_path / "incomplete") == 1
    assert run(*batch_args, "--source", empty_data, "--restart") == 0
    assert "kept" in capsys.readouterr().out
    assert len(csv_records(tmp_path / "run_date=2024-07-01" / "brand_share_shift")) == 2


def test_date_dependent_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        run("silent_stores", "--source", "anywhere")
    assert "--run-date" in capsys.readouterr().err


def test_settings_are_built_from_json():
    rule = {
        "name": "any",
        "categories": ["Seeds"],
        "min_change": 0.2,
        "max_prior_rank": 3,
    }
    assert Settings.from_mapping(
        {"alert_rules": [rule], "store_thresholds": {"chain_stores": 5}}
    ) == Settings(
        alert_rules=(AlertRule("any", ("Seeds",), 0.2, 3),),
        store_thresholds=StoreThresholds(chain_stores=5),
    )


@pytest.mark.parametrize(
    "wrong", [{"period_days": 0}, {"store_window_days": 0}, {"perod_days": 7}]
)
def test_invalid_setting_raises_error_naming_the_key(wrong):
    with pytest.raises((TypeError, ValueError), match=next(iter(wrong))):
        Settings.from_mapping(wrong)


def test_every_job_is_documented_and_has_description():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, job in discover_jobs().items()
        if f"`{name}`" not in jobs_doc or not get_job_description(job)
    ] == []
