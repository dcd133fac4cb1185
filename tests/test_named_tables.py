"""Tests for catalog table lookups, bucketed joins and refreshes."""

import uuid

import pytest

from optionbook.crosscheck import get_job_sql
from optionbook.operators.positions import position_campaigns
from optionbook.plans import closeouts, edits, ledgers
from optionbook.plans.named_tables import (
    named_table_closeout,
    named_table_refresh,
    publish_named_books,
)
from optionbook.sources import catalog
from optionbook.sources.catalog import (
    CatalogTable,
    use_bucketed_joins,
    apply_per_portfolio,
)
from optionbook.sources.schemas import LEDGER_REQUIRED_COLUMNS, LEDGER_SHEET_COLUMNS
from optionbook.sources.tables import read_table
from optionbook.streaming.feeds import equity_price_stream
from tests.odd_tables import make_edge_case_tables
from tests.plain_files import read_sample_table_rows, workbook
from tests.support import (
    SimulatedCrash,
    append_parquet_file,
    assert_same_rows,
    by,
    get_parquet_mtimes,
    sample_data_dir,
    query_duckdb,
    crash_after,
    read_parquet_rows,
    write_tables,
)


def unique_table_name():
    return f"table_{uuid.uuid4().hex}"


def make_sheet_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id % 3 AS portfolio_id", "id AS row_pos", "'mine' AS `own column`"
    )


def stored_books(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    sources = ("snapshot_rows", "trade_legs")
    tables = [
        CatalogTable.store(
            unique_table_name(), read_table(spark, data_dir, s), str(tmp_path / s), 64
        )
        for s in sources
    ]
    return tables, query_duckdb(get_job_sql("position_campaigns"), data_dir)


def test_campaigns_match_sql_before_and_after_ledger_refresh(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    loaded = read_sample_table_rows(
        data_dir,
        "ledger",
        LEDGER_SHEET_COLUMNS,
        LEDGER_REQUIRED_COLUMNS,
        "working_books",
    )
    campaigns = named_table_refresh(spark, data_dir, str(tmp_path / "out"))
    rejected = by(
        "portfolio_id", "reason", read_parquet_rows(tmp_path / "out" / "quarantine")
    )
    replaced = (
        by(
            "portfolio_id",
            "first_row",
            read_parquet_rows(f"{data_dir}/portfolios.parquet"),
        ).keys()
        - rejected.keys()
    )
    assert replaced >= {leg["portfolio_id"] for leg in loaded} and {
        "missing",
        "unreadable",
    } <= set(rejected.values())

    legs = [
        leg
        for leg in read_parquet_rows(f"{data_dir}/trade_legs.parquet")
        if leg["portfolio_id"] not in replaced
    ]
    legs += [leg | {"leg_id": -i} for i, leg in enumerate(loaded)]
    refreshed_dir = write_tables(
        tmp_path,
        trade_legs=legs,
        snapshot_rows=read_parquet_rows(f"{data_dir}/snapshot_rows.parquet"),
    )
    for phase, source_dir in {"before": data_dir, "after": refreshed_dir}.items():
        actual = campaigns.filter(campaigns.reading == phase).drop("reading")
        assert_same_rows(
            actual, query_duckdb(get_job_sql("position_campaigns"), source_dir)
        )


def test_ledger_and_snapshot_are_joined_without_shuffle(spark, tmp_path, capsys):
    tables, expected = stored_books(spark, tmp_path)
    with use_bucketed_joins(spark):
        campaigns = apply_per_portfolio(position_campaigns, *tables)
        campaigns.explain("formatted")
        assert_same_rows(campaigns, expected)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "notes" not in plan


def test_skewed_portfolio_is_written_and_read_in_parallel(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(catalog, "BUCKET_ROWS", 10)
    tables, expected = stored_books(spark, tmp_path)
    assert (
        tables[1].large_portfolios
        and len(get_parquet_mtimes(tmp_path / "trade_legs")) > 10
    )
    with use_bucketed_joins(spark):
        campaigns = apply_per_portfolio(position_campaigns, *tables)
        campaigns.explain("formatted")
        assert_same_rows(campaigns, expected)
    assert capsys.readouterr().out.count("Bucketed: false") == 2


def test_other_session_sees_new_data_after_refresh(spark, tmp_path):
    table = CatalogTable.store(
        unique_table_name(), make_sheet_df(spark, 6), str(tmp_path / "a b%"), 2
    )
    other_session_table = CatalogTable(spark.newSession(), table.name)
    assert other_session_table.read().count() == 6
    table.replace_portfolios(
        make_sheet_df(spark, 2), spark.sql("SELECT 1L AS portfolio_id, 9L AS row_pos")
    )
    assert other_session_table.read().count() == 6
    assert by("row_pos", "own column", other_session_table.refresh()) == {
        2: "mine",
        5: "mine",
        9: None,
    }
    assert [folder.name for folder in tmp_path.iterdir()] == ["a b%"]


def test_failed_overwrite_preserves_data_and_unknown_column_or_table_raises(
    spark, tmp_path
):
    table = CatalogTable.store(
        unique_table_name(), make_sheet_df(spark, 6), str(tmp_path), 2
    )
    with pytest.raises(Exception, match="midway"):
        table.overwrite(
            table.read().filter("IF(row_pos < 5, true, raise_error('midway'))")
        )
    with pytest.raises(ValueError, match="stray"):
        table.overwrite(table.read().selectExpr("*", "1 AS stray"))
    assert_same_rows(table.refresh(), make_sheet_df(spark, 6))
    with pytest.raises(LookupError, match="no_such_table"):
        CatalogTable(spark, "no_such_table")


def test_refresh_reassigns_campaign_of_unsuffixed_symbol_and_is_idempotent(
    spark, tmp_path
):
    rows = {
        1: ["Symbol", "ID", "Position", "Is Closed"],
        2: ["A", 2, "SC"],
        4: ["A", 2, "LNG", "Y"],
    }
    workbook_bytes = workbook(rows, "LedgerTable", "A1:D4", "Trades", hidden=(2,))
    data_dir = write_tables(
        tmp_path,
        portfolios=[{"portfolio_id": n, "ledger_book": "l.xlsx"} for n in (1, 2)],
        working_books=[
            {
                "file_id": 1,
                "portfolio_id": 1,
                "file_name": "L.xlsx",
                "file_bytes": workbook_bytes,
            }
        ],
        trade_legs=[
            {"leg_id": n, "portfolio_id": n, "row_pos": 0, "symbol": "A", "trade_no": 1}
            for n in (1, 2)
        ],
        snapshot_rows=[
            {"row_id": n, "portfolio_id": n, "row_pos": 0, "symbol": "A"}
            for n in (1, 2)
        ],
    )
    table_names = {
        "ledger_table": unique_table_name(),
        "snapshot_table": unique_table_name(),
    }

    def run_refresh():
        campaigns = named_table_refresh(spark, data_dir, **table_names).selectExpr(
            "reading || row_id AS key", "*"
        )
        legs = by(
            "leg_id",
            ["portfolio_id", "row_pos"],
            spark.table(table_names["ledger_table"]),
        )
        return (
            by("key", ["trade_no", "legs", "open_legs", "open_short_calls"], campaigns),
            legs,
        )

    (first_result, legs), old, new = run_refresh(), (1, 1, 1, 0), (2, 2, 1, 1)
    assert (
        first_result == {"before1": old, "before2": old, "after1": new, "after2": old}
        and len(legs) == 4
    )
    assert run_refresh() == (first_result | {"before1": new}, legs)


def test_job_reads_catalog_tables_and_result_is_published_to_same_table(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    database = unique_table_name()
    edited_dir = str(tmp_path / "edited")
    publish_named_books(spark, data_dir, database, str(tmp_path / "a b%"))
    snapshot_mtimes = get_parquet_mtimes(tmp_path / "a b%" / "tables" / "snapshot_rows")
    requests_dir = write_tables(
        tmp_path / "requests", row_edits=make_edge_case_tables()["row_edits"]
    )
    changed_df = edits.ledger_row_edits(
        spark, [f"catalog:{database}", requests_dir], edited_dir
    )
    assert_same_rows(
        changed_df, query_duckdb(get_job_sql("ledger_row_edits"), data_dir)
    )

    published = by(
        "table_name", "n_rows", publish_named_books(spark, edited_dir, database)
    )
    assert published == {
        f"{database}.trade_legs": len(make_edge_case_tables()["trade_legs"])
    }
    assert_same_rows(
        ledgers.open_legs(spark, f"catalog:{database}"),
        ledgers.open_legs(spark, edited_dir),
    )
    assert snapshot_mtimes and snapshot_mtimes == get_parquet_mtimes(
        tmp_path / "a b%" / "tables" / "snapshot_rows"
    )


def test_catalog_closeout_resumes_with_same_result_after_crash_between_table_writes(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    database = unique_table_name()
    out_dir = str(tmp_path / "out")
    baseline_dir = str(tmp_path / "plain")
    audit = closeouts.expiry_closeout(spark, data_dir, baseline_dir)

    def assert_catalog_tables_match(**expected_dirs):
        for name, expected_dir in expected_dirs.items():
            assert_same_rows(
                read_table(spark, f"catalog:{database}", name),
                read_table(spark, expected_dir, name),
            )

    with crash_after("trade_legs_published.json"), pytest.raises(SimulatedCrash):
        named_table_closeout(spark, data_dir, out_dir, database)
    assert_catalog_tables_match(trade_legs=baseline_dir, snapshot_rows=data_dir)
    assert_same_rows(named_table_closeout(spark, data_dir, out_dir, database), audit)
    assert_catalog_tables_match(trade_legs=baseline_dir, snapshot_rows=baseline_dir)


def test_catalog_feed_is_refreshed_on_read_and_supports_streaming(spark, tmp_path):
    quotes = make_edge_case_tables()["equity_quotes"]
    database = unique_table_name()
    data_dir = write_tables(tmp_path, equity_quotes=quotes[:5])
    source = f"catalog:{database}"
    with pytest.raises(FileNotFoundError, match=database):
        read_table(spark, [source, data_dir], "equity_quotes")
    spark.sql(f"CREATE DATABASE {database}")
    spark.catalog.createTable(
        f"{database}.equity_quotes", f"{data_dir}/equity_quotes.parquet"
    )
    with pytest.raises(LookupError, match="trade_legs"):
        read_table(spark, source, "trade_legs")
    assert read_table(spark, source, "equity_quotes").count() == 5
    append_parquet_file(data_dir, "equity_quotes", quotes[5:])
    assert read_table(spark, source, "equity_quotes").count() == len(quotes)
    assert_same_rows(
        equity_price_stream(spark, source),
        query_duckdb(get_job_sql("equity_price_stream"), data_dir),
    )
