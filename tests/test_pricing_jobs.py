"""Tests for market data providers, price documents and the end-to-end price refresh."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from optionbook.operators import price_updates
from optionbook.operators.positions import extract_option_legs
from optionbook.operators.pricing import number_outcomes
from optionbook.plans import exports, pricing
from optionbook.sections import SECTIONS
from optionbook.sources import publishing
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.providers import live_chains, live_quotes
from optionbook.sources.tables import NEW_SNAPSHOT
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    by,
    make_df,
    collect_rows,
    crash_before,
    read_parquet_rows,
    write_tables,
)

CALL = "AA260619C00010000"
PUT = "AA260619P00010000"
UNLISTED = "DOWN260619C00010000"
POSITIONS = [
    {
        "row_id": row,
        "portfolio_id": 1,
        "row_pos": row,
        "position_size": "100",
        "last_price": 1.0,
        **cells,
    }
    for row, cells in enumerate(
        [
            {
                "symbol": "AA_17",
                "sc_symbol": CALL,
                "sp_symbol": PUT,
                "lc_symbol": f" {CALL}",
                "lp_symbol": "junk",
            },
            {"symbol": "DOWN", "sc_symbol": UNLISTED, "sc_current_ask": 7.0},
            {"symbol": "É"},
            {"symbol": "AA_4.1"},
            {"symbol": None},
        ]
    )
]
PORTFOLIOS = [
    {
        "portfolio_id": n,
        "snapshot_book": workbook,
        "snapshot_sheet": "S",
        "snapshot_table": "T",
        "first_row": 2,
    }
    for n, workbook in [(1, "épargne v1.2.xlsm"), (2, "empty.xlsx")]
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", snapshot_rows=POSITIONS, portfolios=PORTFOLIOS
    )


class FakeVendor:
    """Fake quote and option chain providers that record each request in a separate file."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

        def fetch_quote(ticker):
            Path(folder, uuid.uuid4().hex).write_text(ticker, encoding="utf-8")
            if ticker == "DOWN":
                raise TimeoutError("too slow")
            return {"lastPrice": float("nan"), "previousClose": 55.5}

        def fetch_chain(underlying, expiry):
            Path(folder, uuid.uuid4().hex).write_text(
                f"{underlying} {expiry}", encoding="utf-8"
            )
            if underlying == "DOWN":
                raise TimeoutError
            return [{"contract_symbol": CALL, "bid": 1.1, "ask": "1.25"}], [
                {"contract_symbol": PUT},
                {"bid": "x"},
            ]

        self.quotes = live_quotes(fetch_quote)
        self.chains = live_chains(fetch_chain, max_parallel=2)
        self.both = {"quote_provider": self.quotes, "chain_provider": self.chains}

    def requests(self) -> Counter:
        return Counter(
            file.read_text(encoding="utf-8") for file in self.folder.iterdir()
        )


@pytest.fixture
def vendor(tmp_path):
    return FakeVendor(tmp_path / "requests")


def test_each_ticker_is_requested_once_and_failures_are_isolated(
    spark, data_dir, vendor
):
    quotes = pricing.equity_quote_fetch(spark, data_dir, quote_provider=vendor.quotes)
    for _ in range(2):
        actual = by("ticker", ["position_rows", "error_text"], quotes)
        assert actual == {"AA": (2, None), "É": (1, None), "DOWN": (1, "too slow")}
    assert vendor.requests() == {"AA": 1, "É": 1, "DOWN": 1}


def test_each_chain_is_requested_once_and_failures_are_isolated(
    spark, data_dir, vendor
):
    report = pricing.option_chain_fetch(spark, data_dir, chain_provider=vendor.chains)
    actual = by(
        "underlying", ["status", "call_lines", "put_lines", "contracts_listed"], report
    )
    assert actual == {"AA": ("ok", 1, 2, 2), "DOWN": ("failed", 0, 0, 0)}
    assert vendor.requests() == {"AA 2026-06-19": 1, "DOWN 2026-06-19": 1}


def test_empty_tables_trigger_no_requests(spark, tmp_path, vendor):
    empty_dir = write_tables(tmp_path / "empty")
    assert collect_rows(exports.price_refresh(spark, empty_dir, **vendor.both)) == []
    assert not vendor.requests()


def test_unknown_scope_or_leg_type_raises(spark, data_dir):
    with pytest.raises(ValueError, match="scope"):
        pricing.equity_price_run(spark, data_dir, scope="some")
    with pytest.raises(ValueError, match="Leg types"):
        pricing.option_price_run(spark, data_dir, leg_types=["equity"])


def test_only_selected_leg_types_are_priced(spark, data_dir, tmp_path, vendor):
    out_dir = tmp_path / "out"
    outcomes = pricing.option_price_run(
        spark, data_dir, str(out_dir), ["long_puts", "long_calls"], vendor.chains
    )
    assert by("section_key", ["raw_symbol", "price"], outcomes) == {
        "long_calls": (f" {CALL}", 1.1)
    }
    assert by(
        "section_key", "raw_symbol", read_parquet_rows(out_dir / "rejected_symbols")
    ) == {"long_puts": "junk"}
    assert vendor.requests() == {"AA 2026-06-19": 1}


def test_missing_leg_columns_are_skipped(spark):
    snapshot = make_df(spark, "snapshot_rows", POSITIONS).drop("sc_symbol", "lp_symbol")
    assert by("section_key", "canonical_symbol", extract_option_legs(snapshot)) == {
        "short_puts": PUT,
        "long_calls": CALL,
    }


def test_outcome_numbering_is_independent_of_portfolio_size_threshold(spark):
    outcomes = spark.range(900).selectExpr(
        "id AS row_id",
        "least(id % 5, 1) AS portfolio_id",
        "id * 37 % 900 * 500 AS row_pos",
        "IF(id % 2 = 0, 'short_puts', 'long_calls') AS section_key",
        "string(IF(id % 3 = 0, 0, id % 101)) AS lookup_symbol",
    )
    assert_same_rows(
        number_outcomes(outcomes, portfolio_rows=200), number_outcomes(outcomes)
    )


def test_provider_prices_can_be_published_without_being_applied(
    spark, data_dir, tmp_path, vendor
):
    entries = exports.price_export_write(
        spark, data_dir, exports_dir=str(tmp_path / "exports"), **vendor.both
    )
    assert by("symbol", "price", entries) == {
        "AA_17": 55.5,
        "AA_4.1": 55.5,
        "É": 55.5,
        CALL: 1.25,
        f" {CALL}": 1.1,
    }
    assert set(vendor.requests().values()) == {1}
    assert len(list((tmp_path / "exports").glob("pending/*/*.json"))) == len(PORTFOLIOS)


def test_resumed_refresh_reuses_fetched_prices_and_archives_last(
    spark, data_dir, tmp_path, vendor
):
    out_dir = tmp_path / "out"
    exports_dir = tmp_path / "exports"
    pending_dir = exports_dir / "pending" / "1"
    pending_dir.mkdir(parents=True)
    (pending_dir / "épargne v1.2.json").write_text("an earlier document")
    (pending_dir / "what-if.json").write_text("another workbook's document")

    def run_refresh():
        run_time = datetime(2026, 6, 19, 9)
        return exports.price_refresh(
            spark,
            data_dir,
            str(out_dir),
            str(exports_dir),
            "all",
            run_time,
            **vendor.both,
        )

    with crash_before(NEW_SNAPSHOT), pytest.raises(SimulatedCrash):
        run_refresh()
    assert not (exports_dir / "updated").exists()
    document = json.loads(
        (pending_dir / "épargne v1.2.json").read_text(encoding="utf-8")
    )
    identity = {
        "wkb": "épargne v1.2.xlsm",
        "wks": "S",
        "tbl": "T",
        "created": "2026-06-19T09:00:00",
    }
    assert document["identity"] == identity
    assert document["equity"] == {
        "symbol_column": "Symbol",
        "target_column": "Last Price",
        "prices": [
            {"symbol": symbol, "price": 55.5} for symbol in ("AA_17", "AA_4.1", "É")
        ],
        "summary": {
            "total": 5,
            "succeeded": 3,
            "failed": 2,
            "failed_symbols": ["DOWN", ""],
        },
    }

    prices = by(
        "row_id",
        ["last_price", "sc_current_ask", "lc_contract_value", "cells_written"],
        run_refresh(),
    )
    assert (prices[0], prices[1]) == ((55.5, 1.25, 1.1, 3), (1.0, 7.0, None, 0))
    assert set(vendor.requests().values()) == {1}
    assert [file.name for file in pending_dir.iterdir()] == ["what-if.json"]
    (empty_document,) = (
        json.loads(file.read_text())
        for file in (exports_dir / "updated" / "2").glob("*~empty.json")
    )
    assert list(empty_document) == ["identity", *(section.key for section in SECTIONS)]
    assert empty_document["long_puts"]["summary"] == {
        "total": 0,
        "succeeded": 0,
        "failed": 0,
        "failed_symbols": [],
    }
    assert len(read_parquet_rows(out_dir / "summary")) == 10
    assert json.loads((out_dir / "timings.json").read_text()).keys() == {
        "fetch_seconds",
        "total_seconds",
    }


def test_write_verification_failure_aborts_refresh_before_archiving(
    spark, data_dir, tmp_path, vendor, monkeypatch
):
    original_apply_prices = price_updates.apply_prices

    def apply_incorrect_prices(snapshot, entries):
        return original_apply_prices(snapshot, entries).withColumn(
            "last_price", col("last_price") + 0.002
        )

    monkeypatch.setattr(price_updates, "apply_prices", apply_incorrect_prices)
    with pytest.raises(exports.WriteVerificationError):
        exports.price_refresh(
            spark, data_dir, str(tmp_path / "out"), quote_provider=vendor.quotes
        )
    assert [folder.name for folder in (tmp_path / "out" / "exports").iterdir()] == [
        "pending"
    ]


@pytest.mark.parametrize("padding", [0, 33 << 20])
def test_published_document_validation_is_independent_of_file_size(
    spark, tmp_path, padding
):
    def make_document(workbook):
        sections = {
            section.key: {"prices": [{"symbol": "A", "price": 1}]}
            for section in SECTIONS
        }
        return json.dumps(
            {
                "identity": {"wkb": workbook, "created": "2026-06-19T16:00:00"},
                **sections,
            },
            indent=7,
        )

    # One valid document, one deliberately truncated, and one for a different workbook.
    for n, text in enumerate(
        [
            make_document("b.xlsx"),
            make_document("b.xlsx")[:-200],
            make_document("other.xlsx"),
        ]
    ):
        (tmp_path / "pending" / str(n)).mkdir(parents=True)
        (tmp_path / "pending" / str(n) / "b.json").write_text(" " * padding + text)
    portfolios = make_df(
        spark,
        "portfolios",
        [{"portfolio_id": n, "snapshot_book": "b.xlsx"} for n in range(3)],
    )
    entries = publishing.read_published_entries(
        PortfolioFolders(spark, str(tmp_path)).listing(), portfolios
    )
    assert by("portfolio_id", "count", entries.groupBy("portfolio_id").count()) == {
        0: 5
    }


def test_every_document_is_either_quarantined_or_applied(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    report = collect_rows(
        exports.price_export_intake(spark, data_dir, str(tmp_path / "intake"))
    )
    bodies = by("export_id", "body", tables["price_exports"])
    rejected = {
        row["export_id"]: (row["status"], bodies[row["export_id"]])
        for row in report
        if row["status"] != "ok"
    }
    assert (
        by(
            "export_id",
            ["reason", "body"],
            read_parquet_rows(tmp_path / "intake" / "quarantine"),
        )
        == rejected
    )
    assert len(read_parquet_rows(tmp_path / "intake" / "entries")) == sum(
        row["entries"] or 0 for row in report
    )

    exports.price_export_apply(spark, data_dir, str(tmp_path / "apply"))
    applied = by(
        "export_id",
        "file_name",
        read_parquet_rows(tmp_path / "apply" / "applied_documents"),
    )
    assert applied.keys() == bodies.keys() - rejected.keys()


def test_string_entries_are_ignored_and_trailing_content_is_malformed(spark, tmp_path):
    document = {section.key: {"prices": []} for section in SECTIONS}
    document["identity"] = {
        "wkb": "épargne v1.2.xlsm",
        "created": "2026-06-19T16:00:00",
    }
    document["equity"]["prices"] = [
        json.dumps({"symbol": "DOWN", "price": 9}),
        {"symbol": "É", "price": 8},
    ]
    # Synthetic trailing content to append after the JSON object.
    suffixes = ["", ',{"end_of_json_text":true}]} junk', " 1"]
    files = [
        {
            "export_id": export_id,
            "portfolio_id": 1,
            "file_name": "a.json",
            "body": json.dumps(document) + suffix,
        }
        for export_id, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(
        tmp_path, snapshot_rows=POSITIONS, portfolios=PORTFOLIOS, price_exports=files
    )
    statuses = by("export_id", "status", exports.price_export_intake(spark, data_dir))
    assert statuses == {0: "ok", 1: "malformed", 2: "malformed"}
    assert by("row_id", "last_price", exports.price_export_apply(spark, data_dir)) == {
        0: 1,
        1: 1,
        2: 8,
        3: 1,
        4: 1,
    }
