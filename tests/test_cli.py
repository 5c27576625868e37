"""End-to-end CLI tests, from landed files to reports."""

import csv
import re
from functools import partial
from pathlib import Path

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.rows import april, later, record, response, stored
from wattledger.catalog import get_all_queries
from wattledger.cli import FACT_REPORTS, main
from wattledger.plans.fact import expected_sql
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.sources.service import Service
from wattledger.sources.warehouse import FACT_POWER_MARKET, STG_SYSTEM_PRICES
from wattledger.streaming.readings import FEED_SESSIONS


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_documentation_lists_every_query():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", documentation, re.MULTILINE) == list(
        get_all_queries()
    )


def test_end_to_end_from_landed_files_to_reports(awkward, warehouse, tmp_path, capsys):
    def run_cli(*args) -> int:
        return main([*args, "--warehouse", warehouse.root.path], awkward.spark)

    archive_args = ["--archive", land_responses(awkward, warehouse).path]
    quote_args = [
        "--gas",
        land_quotes(awkward, warehouse, "gas"),
        "--carbon",
        land_quotes(awkward, warehouse, "carbon"),
    ]
    assert run_cli("run", *archive_args, *quote_args, "--run-id", "1", "--strict") == 1
    assert "stopped: response" in capsys.readouterr().err

    assert (
        run_cli("stage", *archive_args)
        == run_cli("load-quotes", *quote_args)
        == run_cli("publish")
        == 0
    )
    row_count = assert_matches_sql(
        warehouse.table(FACT_POWER_MARKET).read(),
        expected_sql.RAW_TO_FACT,
        awkward.folder,
    )
    assert (
        run_cli(
            "report",
            "daily_row_counts",
            "--output",
            str(tmp_path / "days"),
            "--format",
            "csv",
        )
        == 0
    )
    daily_rows = [
        row
        for file in tmp_path.glob("days/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sum(int(row["row_count"]) for row in daily_rows) == row_count

    capsys.readouterr()
    assert run_cli("sql", "SELECT price FROM price_duration WHERE rank_desc = 1") == 0
    assert "120.0" in capsys.readouterr().out
    assert (
        run_cli("merge-responses", *archive_args)
        == run_cli("merge-quotes", *quote_args)
        == run_cli("rebuild")
        == 0
    )
    merged_count = warehouse.table(STG_SYSTEM_PRICES).read().count()
    assert (
        0
        < merged_count
        == warehouse.table(FACT_POWER_MARKET).read().count()
        < row_count
    )


def test_merged_revision_is_published_and_all_reports_run(spark, warehouse, tmp_path):
    def run_cli(*args) -> int:
        return main([*args, "--warehouse", warehouse.root.path], spark)

    for step, sbp in (("stage", 5), ("merge-responses", 99)):
        api_response = response(
            "system-prices",
            april(1),
            [record(april(1), 1, systemBuyPrice=sbp)],
            fetched=later(sbp),
        )
        archive = land_responses(
            stored(spark, tmp_path / step, api_responses=[api_response]), warehouse
        )
        assert run_cli(step, "--archive", archive.path) == run_cli("publish") == 0
        assert_same_rows(
            warehouse.table(FACT_POWER_MARKET).read().select("sbp_gbp_mwh"), [(sbp,)]
        )
    assert {run_cli("report", name) for name in FACT_REPORTS} == {0}
    assert run_cli("serve-views", "--database", "served") == 0
    assert_same_rows(spark.newSession().table("served.price_duration"), [(99.0, 1)])


def test_strict_fetch_fails_only_when_a_request_fails(
    spark, tmp_path, monkeypatch, capsys
):
    def run_fetch(demand_status: int, *flags) -> int:
        def fake_transport(url):
            return demand_status if "INDO" in url else 200, '{"data": []}'

        monkeypatch.setattr(
            "wattledger.cli.Service", partial(Service, transport=fake_transport)
        )
        date_args = ["--days", "2026-04-01", "2026-04-01"]
        return main(
            [
                "fetch",
                "--archive",
                str(tmp_path / "archive"),
                "--markets",
                "7",
                *date_args,
                *flags,
            ],
            spark,
        )

    assert run_fetch(500) == 0
    assert "failed: 7 INDO 2026-04-01 http_error 500" in capsys.readouterr().err
    assert run_fetch(503, "--strict") == 1
    assert (
        "stopped: market 7 lacks INDO for 2026-04-01: http_error"
        in capsys.readouterr().err
    )
    assert run_fetch(200, "--strict") == 0


def test_jobs_run_on_stored_feeds(awkward, warehouse, capsys):
    path_args = ["--data", awkward.folder, "--warehouse", warehouse.root.path]
    for command in (["migrate"], ["refresh-fact"], ["stream", FEED_SESSIONS.name]):
        assert main([*command, *path_args], awkward.spark) == 0
    assert_matches_sql(
        warehouse.table(FACT_POWER_MARKET).read(),
        expected_sql.MARKET_FACT,
        awkward.folder,
    )
    assert not warehouse.table(FEED_SESSIONS).read().isEmpty()

    assert main(["query", "css_range", "--data", awkward.folder], awkward.spark) == 0
    assert (
        str(fetch_sql_rows(awkward, expected_sql.CSS_RANGE)[0][2])
        in capsys.readouterr().out
    )
