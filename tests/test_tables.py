"""Tests for reading, slicing, patching and storing tables."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from optionbook import cli
from optionbook.crosscheck import get_job_sql
from optionbook.operators import ledger, updates
from optionbook.operators.market_data import unpivot_bars, get_closing_prices
from optionbook.plans import ledgers
from optionbook.sources.schemas import LEDGER_SHEET_COLUMNS
from optionbook.sources.sheet_tables import conform_to_schema, read_sheet_table
from optionbook.sources.storage import JobRun, get_scratch_dir
from tests.support import (
    assert_same_rows,
    by,
    sample_data_dir,
    query_duckdb,
    read_parquet_rows,
    utc,
    write_tables,
)


@pytest.fixture
def sheet(spark):
    key_exprs = ["id + 100 AS row_id", "1L AS portfolio_id", "id AS row_pos"]
    return spark.range(10).selectExpr(*key_exprs, "id AS a", "'x' AS b")


def test_sheet_headers_map_to_typed_columns(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text(
        'ID,Symbol,Exp Date,Gain (%)\n2,"A\n""B""",2026-06-19,5\n2.5,,soon,\n'
    )
    ledger_df = read_sheet_table(spark, str(path), "csv", LEDGER_SHEET_COLUMNS)
    actual = by("trade_no", ["symbol", "exp_date", "gain", "notes"], ledger_df)
    assert actual == {
        2: ('A\n"B"', date(2026, 6, 19), "5", None),
        None: (None, None, None, None),
    }
    with pytest.raises(ValueError, match="position_code.*is_closed"):
        read_sheet_table(
            spark,
            str(path),
            "csv",
            LEDGER_SHEET_COLUMNS,
            required=["symbol", "position_code", "is_closed"],
        )
    nan_df = spark.sql("SELECT double('NaN') AS `Exit Und Price`")
    assert (
        conform_to_schema(nan_df, LEDGER_SHEET_COLUMNS).first().exit_und_price is None
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [(0, None), (2, 5), (-3, None), (1, -7), (8, 99), (-99, 2), (5, 2)],
)
def test_slice_rows_matches_python_slicing(sheet, start, end):
    assert_same_rows(
        ledger.slice_rows(sheet, ["a"], start, end),
        [{"a": a} for a in range(10)[start:end]],
    )


def test_slice_rows_reports_all_unknown_columns(sheet):
    with pytest.raises(ValueError, match="'c', 'd'"):
        ledger.slice_rows(sheet, ["a", "c", "d"])


@pytest.mark.parametrize("after_gaps", [[], [5_000, 2**63 - 1]])
def test_slice_requests_span_pages_and_rejections_list_all_unknown_columns(
    spark, tmp_path, after_gaps
):
    row_positions = [*range(300), *after_gaps]
    legs = [
        {
            "leg_id": row_pos,
            "portfolio_id": 1,
            "row_pos": row_pos,
            "symbol": str(row_pos),
        }
        for row_pos in row_positions
    ]
    slice_specs = [
        (63, 65, None),
        (64, 128, None),
        (-200, None, None),
        (0, 1, ["z", "symbol", None, "y", "z"]),
    ]
    slice_specs += [(5_000, 6_000, None)]
    requests = [
        {"request_id": request_id, "portfolio_id": 1, "request_kind": "slice"}
        | {"start_row": start, "end_row": end, "column_names": columns}
        for request_id, (start, end, columns) in enumerate(slice_specs)
    ]
    data_dir = write_tables(tmp_path / "data", trade_legs=legs, read_requests=requests)
    slices_df = ledgers.ledger_slices(spark, data_dir, str(tmp_path))
    assert_same_rows(slices_df, query_duckdb(get_job_sql("ledger_slices"), data_dir))
    assert by(
        "request_id",
        "unknown_columns",
        read_parquet_rows(tmp_path / "refused_requests"),
    ) == {3: ["", "y", "z"]}


def test_long_roll_chain_resolves_to_first_leg(spark, tmp_path):
    start = utc("2024-01-01T15:00")
    legs = [
        {
            "leg_id": n,
            "portfolio_id": 1,
            "row_pos": n * 7 % 300,
            "symbol": "A",
            "trade_no": 1,
            "position_code": "SC",
        }
        | {
            "is_closed": "Y",
            "entry_fill_time": start + timedelta(n),
            "exit_fill_time": start + timedelta(n + 1),
        }
        for n in range(300)
    ]
    chains_df = ledgers.short_call_roll_chains(
        spark, write_tables(tmp_path, trade_legs=legs)
    )
    assert by("leg_id", ["first_leg_id", "rolls", "started_at"], chains_df) == {
        n: (0, n, start) for n in range(300)
    }


def test_patch_updates_only_target_cells_and_allows_nulls(spark, sheet):
    patch_df = spark.sql("SELECT 103L AS row_id, string(NULL) AS b")
    updates.validate_patch(sheet, patch_df, "row_id")
    patched_df = updates.update_rows(sheet, patch_df, "row_id")
    assert patched_df.columns == sheet.columns
    assert by("a", "b", patched_df) == {a: None if a == 3 else "x" for a in range(10)}


@pytest.mark.parametrize(
    "patch",
    [
        "999L AS row_id",
        "100L AS row_id, 1 AS c",
        "explode(array(100L, 100L)) AS row_id",
    ],
)
def test_validate_patch_rejects_unknown_or_duplicate_targets(spark, sheet, patch):
    with pytest.raises(ValueError):
        updates.validate_patch(sheet, spark.sql(f"SELECT {patch}"), "row_id")


def test_update_slice_overwrites_consecutive_rows_and_rejects_out_of_bounds(
    spark, sheet
):
    block_df = spark.range(3).selectExpr(
        "1L AS portfolio_id", "id AS row_pos", "-1L AS a", "'new' AS b"
    )
    actual = by("row_pos", ["a", "b"], updates.update_slice(sheet, block_df, 7, ["b"]))
    assert actual == {
        row_pos: (row_pos, "new" if row_pos >= 7 else "x") for row_pos in range(10)
    }
    assert_same_rows(updates.update_slice(sheet, block_df.filter("false"), 10), sheet)
    for start in (8, -1):
        with pytest.raises(ValueError):
            updates.update_slice(sheet, block_df, start)


def test_closing_prices_from_wide_format_bars(spark):
    wide_df = spark.createDataFrame(
        [
            (utc("2026-06-19T15:00"), 1, 100.0, 7.0),
            (utc("2026-06-19T15:01"), 2, 101.5, float("nan")),
        ],
        "bar_time timestamp, bar_id bigint, AA double, `B.C` double",
    )
    closes_df = get_closing_prices(unpivot_bars(wide_df), date(2026, 6, 19))
    assert by("ticker", "close_price", closes_df) == {"AA": 101.5, "B.C": 7}


def test_job_run_rejects_resume_with_different_settings(spark, tmp_path):
    JobRun(spark, str(tmp_path), "job", scope="all")
    JobRun(spark, str(tmp_path), "job", scope="all")
    with pytest.raises(ValueError, match="belongs to"):
        JobRun(spark, str(tmp_path), "job", scope="visible")


def test_missing_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        ledgers.open_legs(
            spark, [str(tmp_path / "mistyped"), sample_data_dir("sf0.001")]
        )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    assert get_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_cli_passes_typed_options(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = sample_data_dir("sf0.001")
    result_dir = tmp_path / "result"
    cli.main(
        [
            "open_legs",
            "--data",
            data_dir,
            "--business-day",
            "2026-07-01",
            "--result",
            str(result_dir),
        ]
    )
    assert_same_rows(
        read_parquet_rows(result_dir),
        ledgers.open_legs(spark, data_dir, date(2026, 7, 1)),
    )
