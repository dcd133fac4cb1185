"""Tests for ledger CSV dump ingestion, using Python's csv module as the reference parser."""

import csv
import io
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from optionbook.operators.ledger_versions import COMPARED_COLUMNS
from optionbook.plans import books
from optionbook.sources import csv_dumps
from optionbook.sources.folders import PortfolioFolders
from tests import odd_tables
from tests.plain_files import dump_records
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    by,
    get_parquet_mtimes,
    collect_rows,
    sample_data_dir,
    read_parquet_rows,
    utc,
    write_tables,
)

# Synthetic cell values, many of them intentionally malformed.
CELL_VALUES = {
    "Symbol": ["AA", " AA", "", '"', "a,b", "é\U0001f4c8"],
    "ID": ["1", "+2", "-3", "", "1.0", "x"],
    "Position": ["SC", ""],
    "Exp Date": ["2026-06-19", "2026-06-19", "2026-02-30", ""],
    "Strike Price": ["10", "1.0005", "1e9", "nan"],
    "Exit Fill Time": [
        "2026-06-19T16:00:00-04:00",
        "2026-06-19T20:00:00Z",
        "2026-06-19T16:00:00",
    ],
    "GUID Lookup": ["a", "b", "c", "d", ""],
    "Notes": [
        "",
        "two\r\nlines",
        "\n\n",
        'say ""hi"",\r',
        "back\\slash",
        '"x", ' * 6_000,
    ],
    "Unknown": ["?"],
}


def make_edge_case_dump(rng):
    header = rng.sample(
        list(CELL_VALUES), rng.choice([len(CELL_VALUES)] * 3 + [len(CELL_VALUES) - 1])
    )
    buffer = io.StringIO(newline="")
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    buffer.write(
        rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}" + line_ending])
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 8])):
        use_defaults = rng.random() < 0.5
        record = [
            (
                CELL_VALUES[name][0]
                if use_defaults and name != "GUID Lookup"
                else rng.choice(CELL_VALUES[name])
            )
            for name in header
        ]
        writer.writerow(
            rng.choice([record] * 8 + [record[1:], [*record, ""], [], [""]])
        )
    buffer.write(
        rng.choice(
            [
                "",
                "",
                'in"side,"after"wards' + "," * (len(header) - 2),
                '"never closed,\n',
            ]
        )
    )
    return buffer.getvalue().encode()


def make_dump_file(file_id, portfolio_id, content, day=1):
    metadata = {
        "folder": "dumps",
        "file_name": "d.CSV",
        "saved_at": utc(f"2026-06-0{day}T12:00"),
    }
    return {
        "file_id": file_id,
        "portfolio_id": portfolio_id,
        "file_bytes": content,
        **metadata,
    }


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir("sf0.01")
    rng = Random(5)
    contents = [make_edge_case_dump(rng) for _ in range(60)] + [
        b"",
        b"Symbol,ID,Position\n\xff,1,SC",
    ]
    files = [
        make_dump_file(n, n % 7 + 3, content, rng.randint(1, 3))
        for n, content in enumerate(contents)
    ]
    return write_tables(
        tmp_path_factory.mktemp("dumps"),
        book_files=files,
        trade_legs=odd_tables.legs(rng),
    )


def build_dump_histories(data_dir):
    histories = defaultdict(list)
    for file in sorted(
        read_parquet_rows(f"{data_dir}/book_files.parquet"),
        key=lambda f: (f["saved_at"], f["file_id"]),
    ):
        if (records := dump_records(file)) is not None:
            histories[file["portfolio_id"]].append((file["file_id"], records))
    return histories


def test_ingest_casts_values_and_flags_invalid_records(spark, data_dir):
    expected = [
        record
        for history in build_dump_histories(data_dir).values()
        for _, dump in history
        for record in dump
    ]
    assert_same_rows(books.ledger_csv_ingest(spark, data_dir), expected)


def test_latest_dump_overwrites_ledger(spark, data_dir):
    histories = build_dump_histories(data_dir)
    expected = [
        leg
        for leg in read_parquet_rows(f"{data_dir}/trade_legs.parquet")
        if leg["portfolio_id"] not in histories
    ]
    for history in histories.values():
        well_formed = [
            record for record in history[-1][1] if record["status"] != "bad_shape"
        ]
        expected += [
            record | {"row_pos": row_pos} for row_pos, record in enumerate(well_formed)
        ]
    result_df = books.ledger_overwrite(spark, data_dir)
    assert_same_rows(
        result_df,
        [{name: row.get(name) for name in result_df.columns} for row in expected],
    )


def test_version_diff_compares_consecutive_dumps(spark, data_dir):
    expected = []
    for portfolio_id, history in build_dump_histories(data_dir).items():
        for (previous_file_id, before), (file_id, after) in pairwise(history):
            old, new = (
                {record["guid_lookup"]: record for record in reversed(dump)}
                for dump in (before, after)
            )
            for guid in {*old, *new} - {None}:
                in_both = guid in old and guid in new
                changed = [
                    name
                    for name in COMPARED_COLUMNS
                    if in_both and old[guid][name] != new[guid][name]
                ]
                if (
                    not in_both
                    or changed
                    or old[guid]["record_no"] != new[guid]["record_no"]
                ):
                    change_type = (
                        "changed"
                        if changed
                        else (
                            "moved"
                            if in_both
                            else "added" if guid in new else "removed"
                        )
                    )
                    ids = {
                        "file_id": file_id,
                        "previous_file_id": previous_file_id,
                        "portfolio_id": portfolio_id,
                    }
                    expected.append(
                        ids
                        | {
                            "guid_lookup": guid,
                            "change_type": change_type,
                            "changed_columns": changed,
                        }
                    )
    assert len({row["change_type"] for row in expected}) == 4
    assert_same_rows(books.ledger_version_diff(spark, data_dir), expected)


def test_folder_ingest_quarantines_invalid_files_and_records(spark, tmp_path):
    folder = tmp_path / "books" / "dumps" / "1"
    folder.mkdir(parents=True)
    dumps = {
        "1~a.csv": b"Symbol,ID,Position\nA,x,SC\nB\n",
        "2~b.csv": b"ID\n1",
        "3~c.csv": b"\xff",
    }
    for name, content in dumps.items():
        (folder / name).write_bytes(content)
    books.ledger_csv_ingest(spark, "unused", str(tmp_path), str(tmp_path / "books"))
    records, files = (
        read_parquet_rows(f"{tmp_path}/quarantined_{kind}")
        for kind in ("records", "files")
    )
    actual = by("record_no", ["reason", "fields"], records)
    assert actual == {0: ("bad_value", ["A", "x", "SC"]), 1: ("bad_shape", ["B"])}
    actual = by("file_id", ["reason", "missing_headers"], files)
    assert actual == {
        2: ("missing_headers", ["Symbol", "Position"]),
        3: ("not_utf8", None),
    }


def test_overwrite_rerun_rewrites_only_portfolios_with_new_dumps(spark, tmp_path):
    header = b"Symbol,ID,Position\n"
    out = str(tmp_path / "out")
    legs = [
        {"leg_id": 10 + n, "portfolio_id": n, "row_pos": 0, "symbol": "old"}
        for n in (1, 2, 3)
    ]
    dumps = [
        make_dump_file(1, 1, header + b"A,1,SC\nB,1,SC"),
        make_dump_file(2, 2, header + b"C,1,SC"),
    ]
    data_dir = write_tables(tmp_path / "data", trade_legs=legs, book_files=dumps)

    def overwrite_and_read():
        books.ledger_overwrite(spark, data_dir, out)
        return by("leg_id", "symbol", read_parquet_rows(f"{out}/ledger"))

    initial_ledger = overwrite_and_read()
    assert (
        sorted(initial_ledger.values()) == ["A", "B", "C", "old"]
        and min(initial_ledger) == 13
    )
    mtimes = get_parquet_mtimes(out)
    assert overwrite_and_read() == initial_ledger and get_parquet_mtimes(out) == mtimes
    append_parquet_file(data_dir, "book_files", [make_dump_file(3, 1, header, day=2)])
    assert overwrite_and_read() == {
        leg_id: symbol
        for leg_id, symbol in initial_ledger.items()
        if symbol in ("C", "old")
    }
    assert {
        row["symbol"]
        for file in mtimes.keys() & get_parquet_mtimes(out)
        for row in read_parquet_rows(file)
    } == {"C", "old"}


def test_overwritten_dump_is_reloaded_with_consecutive_ids(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    dump_path = tmp_path / "books" / "dumps" / "1" / "ledger.csv"
    dump_path.parent.mkdir(parents=True)
    for symbols, expected in [
        (["OLD"], {1: "OLD"}),
        (["NEW", "TOO"], {2: "NEW", 3: "TOO"}),
    ]:
        dump_path.write_text(
            "Symbol,ID,Position\n" + "".join(f"{symbol},1,SC\n" for symbol in symbols)
        )
        books.ledger_overwrite(
            spark, data_dir, str(tmp_path / "out"), str(tmp_path / "books")
        )
        assert (
            by("leg_id", "symbol", read_parquet_rows(tmp_path / "out" / "ledger"))
            == expected
        )


@pytest.fixture(scope="module")
def dump_folder(tmp_path_factory):
    """Build a data directory with its dumps also written under ``books``. Some are random sequences of CSV tokens."""
    rng = Random(8)
    root = tmp_path_factory.mktemp("split")
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "1", "é", "\N{BYTE ORDER MARK}"]
    contents = [
        dump.replace(b'""x"", ' * 5_990, b"")
        for dump in (make_edge_case_dump(rng) for _ in range(25))
    ]
    contents += [
        ("Symbol,ID,Position\n" + "".join(rng.choices(tokens, k=80))).encode()
        for _ in range(40)
    ]
    contents += [
        b"\n" * 99,
        b"\n" * 99 + b"Symbol,ID,Position\nA,1,SC",
        b"Symbol,ID,Position\n" * 9 + b"\xff",
    ]
    files = [
        make_dump_file(n, n % 23, content, rng.randint(1, 3))
        for n, content in enumerate(contents)
    ]
    for file in files:
        path = (
            root
            / "books"
            / "dumps"
            / str(file["portfolio_id"])
            / f"{file['file_id']}~d.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return write_tables(root, book_files=files, trade_legs=odd_tables.legs(rng))


@pytest.mark.parametrize(
    ("split_bytes", "archived"), [(4, False), (61, False), (17, True)]
)
def test_records_and_numbering_are_independent_of_split_size(
    spark, dump_folder, tmp_path, split_bytes, archived
):
    dumps = {
        file["file_id"]: dump_records(file)
        for file in read_parquet_rows(f"{dump_folder}/book_files.parquet")
    }
    books_dir = None if archived else f"{dump_folder}/books"
    records_df = books.ledger_csv_ingest(
        spark, dump_folder, str(tmp_path), books_dir, split_bytes
    )
    assert_same_rows(
        records_df, [record for dump in dumps.values() for record in dump or ()]
    )
    quarantined = by(
        "file_id", "reason", read_parquet_rows(tmp_path / "quarantined_files")
    )
    assert quarantined == {
        n: "missing_headers" for n, dump in dumps.items() if dump is None
    } | {max(dumps): "not_utf8"}


@pytest.mark.parametrize("job", [books.ledger_overwrite, books.ledger_version_diff])
def test_split_and_unsplit_dumps_produce_same_results(spark, dump_folder, job):
    assert_same_rows(job(spark, dump_folder, split_bytes=29), job(spark, dump_folder))


def test_dump_with_quoted_newlines_is_read_across_partitions(spark, tmp_path):
    (tmp_path / "dumps" / "1").mkdir(parents=True)
    records = "".join(f'A,{n},SC,"not\nB,{n},SC,""x""\n"\r\n' for n in range(20_000))
    (tmp_path / "dumps" / "1" / "d.csv").write_bytes(
        f"Symbol,ID,Position,Notes\r\n{records}".encode()
    )
    dumps = csv_dumps.read_valid_dumps(
        PortfolioFolders(spark, str(tmp_path)).listing(), split_bytes=10_000
    )
    parsed_df = csv_dumps.parse_dump_records(dumps).selectExpr(
        "record_no", "trade_no", "spark_partition_id() AS task"
    )
    assert by("record_no", "trade_no", rows := collect_rows(parsed_df)) == {
        n: n for n in range(20_000)
    }
    assert len({row["task"] for row in rows}) > 1
