"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from optionbook.operators.holdings import apply_per_holding
from optionbook.operators.keyed import broadcast_if_small
from optionbook.plans import feeds, ledgers, pricing
from optionbook.sections import SECTIONS
from optionbook.session import session_setting
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.price_documents import read_documents
from optionbook.sources.storage import checkpoint_df
from tests.support import by, make_df, sample_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""

    def explain(job):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            job(spark, sample_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    bars_plan = plan_of(feeds.last_close)
    assert "GreaterThanOrEqual(bar_time" in bars_plan and "volume" not in bars_plan
    calls_plan = plan_of(ledgers.closed_short_calls)
    assert "EqualTo(position_code,SC)" in calls_plan and "notes" not in calls_plan


def test_option_feed_is_filtered_before_single_shuffle(plan_of):
    plan = plan_of(feeds.current_option_quotes)
    assert count_shuffles(plan) == 1 and "BroadcastHashJoin LeftSemi" in plan


def test_first_quote_per_contract_is_selected_without_sort(plan_of):
    assert "Sort" not in plan_of(feeds.current_option_quotes)


def test_equity_pricing_does_not_shuffle_snapshot(plan_of):
    assert count_shuffles(plan_of(pricing.equity_price_run_visible)) == 0


def test_filtering_documents_does_not_reparse_json(plan_of):
    filtered_plan = plan_of(lambda *args: read_documents(*args).filter("status = 'ok'"))
    assert filtered_plan.count("from_json") == plan_of(read_documents).count(
        "from_json"
    )


def test_document_parser_plan_references_each_section_once(spark, capsys):
    read_documents(spark, sample_data_dir("sf0.001")).explain("extended")
    analyzed_plan = (
        capsys.readouterr()
        .out.split("== Analyzed Logical Plan ==")[1]
        .split("== Optimized")[0]
    )
    assert analyzed_plan.count("zip_with") == len(SECTIONS)


def test_table_above_size_threshold_is_not_broadcast(plan_of):
    def explain_join(max_bytes):
        return plan_of(
            lambda spark, _: spark.range(9).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )

    assert "Broadcast" in explain_join(1_600) and "Broadcast" not in explain_join(1_599)


def test_file_writes_and_moves_are_idempotent_on_task_retry(spark, tmp_path):
    names = ["plain.json", "", ".hidden", "../up", "a:b*?.json", "12~é+%41.json"]
    files = spark.createDataFrame(
        list(enumerate(names)), "portfolio_id bigint, file_name string"
    )
    folders = PortfolioFolders(spark, str(tmp_path))
    for _ in range(2):
        folders.write(
            files.selectExpr(
                "*", "'in' AS folder", "7 AS number", "'x' || file_name AS file_bytes"
            )
        )
    written_df = checkpoint_df(folders.read("in"))
    for _ in range(2):
        folders.move(written_df, lit("out"))
    expected = {name: ("out", f"x{name}".encode()) for name in names}
    assert by("file_name", ["folder", "file_bytes"], folders.read()) == expected
    assert len(list(filter(Path.is_file, tmp_path.rglob("*")))) == len(names)


def test_closeout_aggregates_only_holdings_with_positions(spark):
    legs = make_df(
        spark,
        "trade_legs",
        [{"portfolio_id": 1, "symbol": symbol, "trade_no": 1} for symbol in "ABC"],
    )
    positions = make_df(spark, "snapshot_rows", [{"portfolio_id": 1, "symbol": "B_1"}])
    assert (
        apply_per_holding(
            positions, legs, gathered=lambda holdings: holdings, spread=None
        ).count()
        == 1
    )
