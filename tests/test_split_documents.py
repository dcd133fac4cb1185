"""Tests that price documents parse identically whether read by one task or split across many."""

import json
from random import Random

import pytest
from optionbook.plans.exports import price_refresh
from optionbook.sections import SECTIONS
from optionbook.sources.byte_ranges import partition_files_by_size
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.json_lists import extract_outlines_and_runs
from optionbook.sources.price_documents import read_document_files
from tests.support import assert_same_rows, by, make_df, collect_rows

# Synthetic symbols that resemble JSON syntax, and entries that violate the schema in different ways.
SYMBOLS = ["AA", 'a"},{"', "\\", '\\"', "],[", "é\U0001f4c8", ",", '":', "run-0-1"]
MALFORMED_ENTRIES = [
    None,
    7,
    "text",
    '{"symbol": "S", "price": 1}',
    [1, [2, 3]],
    {},
    {"symbol": ["a", "b", "c"], "price": "x"},
]


def document(rng):
    def make_entry():
        valid_entry = {
            "symbol": rng.choice(SYMBOLS),
            "more": [1, {}, 3],
            "price": rng.randrange(999) / 4,
        }
        return valid_entry if rng.random() < 0.93 else rng.choice(MALFORMED_ENTRIES)

    def make_section():
        summary = {
            "total": 1,
            "succeeded": 1,
            "failed": 0,
            "failed_symbols": rng.choices(SYMBOLS, k=20),
        }
        return {
            "a": 1,
            "prices": [make_entry() for _ in range(rng.choice([0, 1, 25]))],
            "summary": summary,
        }

    identity = {
        "wkb": rng.choice(["b.xlsx"] * 9 + ["other.xlsx"]),
        "created": "2026-06-19T16:00:00",
    }
    members = [
        ("identity", identity),
        *((s.key, make_section()) for s in SECTIONS),
        ("equity", make_section()),
    ]
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    members = rng.sample(members, rng.choice([6, 7, 7]))
    serialized_members = (
        f'"{key}": {json.dumps(value, **json_options)}' for key, value in members
    )
    return "{" + ",".join(serialized_members) + "}"


def damaged(text, rng):
    """Randomly corrupt the JSON text or return it unchanged."""
    index = rng.choice([n for n, character in enumerate(text) if character in ',"{}[]'])
    prefix, suffix = text[:index], text[index + 1 :]
    return rng.choice(
        [
            text,
            text,
            prefix,
            prefix + suffix,
            prefix + text[index] * 2 + suffix,
            text + ",1",
        ]
    )


def save(root, documents):
    (root / "pending" / "1").mkdir(parents=True)
    for export_id, text in enumerate(documents):
        (root / "pending" / "1" / f"{export_id}~b.json").write_bytes(text.encode())


@pytest.fixture(scope="module")
def read_at(spark, tmp_path_factory):
    rng = Random(4)
    root = tmp_path_factory.mktemp("documents")
    save(root, [damaged(document(rng), rng) for _ in range(120)])
    files = PortfolioFolders(spark, str(root)).listing()
    portfolios = make_df(
        spark, "portfolios", [{"portfolio_id": 1, "snapshot_book": "b.xlsx"}]
    )

    def read(split_bytes):
        documents, entries = read_document_files(files, portfolios, split_bytes)
        return by("export_id", "status", documents), collect_rows(entries)

    return read


@pytest.mark.parametrize("split_bytes", [23, 301, 2_500])
def test_statuses_and_entries_are_independent_of_split_size(read_at, split_bytes):
    (statuses, entries), (unsplit_statuses, unsplit_entries) = read_at(
        split_bytes
    ), read_at(1 << 20)
    assert statuses == unsplit_statuses and len(set(statuses.values())) == 5
    assert_same_rows(entries, unsplit_entries)


def test_large_document_is_split_into_bounded_chunks(spark, tmp_path):
    prices = [{"symbol": f"T{n}", "price": n} for n in range(30_000)]
    text = json.dumps(
        {"equity": {"prices": prices, "summary": {"failed_symbols": ["F"] * 100_000}}}
    )
    save(tmp_path, [text])
    _, large_files = partition_files_by_size(
        PortfolioFolders(spark, str(tmp_path)).listing(), 20_000
    )
    outlines, runs = extract_outlines_and_runs(large_files, 20_000, (3, 4), "symbol")
    assert len(outlines.first().outline) < len(text) / 100
    assert max(len(run["items"]) for run in collect_rows(runs)) < 20_000
