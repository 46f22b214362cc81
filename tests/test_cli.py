from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import main, parse_options
from tallyhouse.plans.costs.investigation import CostAnalysisConfig
from tallyhouse.plans.questions.bank import Search


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    documentation = Path(__file__).parents[1].joinpath("JOBS.md").read_text("utf-8")
    for name in JOBS:
        assert f"  {name} " in listing
        assert f"[`{name}`]" in documentation
        main(["describe", name])


@pytest.mark.parametrize(
    ("job", "text", "value"),
    [
        ("back_office_reports", "report_date=2026-03-31", date(2026, 3, 31)),
        ("back_office_reports", "output_dir=s3a://bucket/a=b", "s3a://bucket/a=b"),
        ("key_constraint_audit", "strict=true", True),
        ("order_marts_refresh", "revenue_freshness=300", timedelta(minutes=5)),
        (
            "star_schema_load",
            'cutoffs=["2026-02-01", null]',
            (datetime(2026, 2, 1), None),
        ),
        ("entitled_orders_share", 'entitlements={"a": ["WEST"]}', {"a": ("WEST",)}),
        (
            "question_search",
            'search={"text": "7", "limit": null}',
            Search(text="7", limit=None),
        ),
        (
            "credit_trend",
            'investigation={"start": "2026-06-01", "noise_floor": 0.1, "services": ["PIPE"]}',
            CostAnalysisConfig(
                date(2026, 6, 1), noise_floor=Decimal("0.1"), services=("PIPE",)
            ),
        ),
    ],
)
def test_options_are_parsed_to_declared_types(job, text, value):
    assert parse_options(JOBS[job], [text]) == {text.split("=")[0]: value}


@pytest.mark.parametrize("text", ["colour=red", "strict=maybe", "data_dir=x"])
def test_invalid_options_are_rejected_before_job_runs(text):
    with pytest.raises(SystemExit):
        main(["run", "key_constraint_audit", "nowhere", text])


def test_save_option_writes_result(spark, tiny_dir, output):
    main(
        [
            "run",
            "user_credit_attribution",
            tiny_dir,
            "count=3",
            "--save",
            output,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(output, header=True).select("est_credits").count() == 3
