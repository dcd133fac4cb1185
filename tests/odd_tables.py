"""Small edge-case tables, sampled from few distinct values to produce frequent ties and key collisions.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from optionbook.sections import SECTIONS
from tests.support import utc

NAN, INF = float("nan"), float("inf")
DAY = date(2026, 6, 19)
EXPIRIES = [DAY, DAY, DAY, date(2026, 7, 17), date(2026, 1, 16), None]
STRIKES = [Decimal("10"), Decimal("10"), Decimal("10"), Decimal("12.5"), None]
PRICES = [
    0.0,
    0.1,
    0.2,
    0.25,
    1.0,
    1.005,
    1.5,
    2.0,
    2.675,
    10.0,
    11.0,
    -1.0,
    None,
    NAN,
    INF,
]
TICKERS = ["AA", "AA", "AA", "B.C", "DARK"]
CONTRACTS = [
    f"{root}{expiry}{right}{strike}"
    for root in ("AA", "BC")
    for expiry in ("260619", "260717")
    for right in "CP"
    for strike in ("00010000", "00012500")
]
EDGE_CASE_CONTRACTS = [
    *(
        None,
        "",
        " ",
        "junk",
        "AA260230C00010000",
        "aa260619c00010000",
        "ZZ260619C00010000",
        "AA260619C00099000",
    ),
    *(
        " AA260619C00010000",
        "AA260619C00010000\n",
        "\xa0AA260619C00010000",
        "AA  260619C00010000",
    ),
]
TIMESTAMPS = [
    utc(text)
    for text in (
        *(
            "2026-06-01T03:59:59",
            "2026-06-15T04:00:00",
            "2026-06-18T13:30:00",
            "2026-06-19T03:59:00",
        ),
        *(
            "2026-06-19T04:00:00",
            "2026-06-19T13:29:00",
            "2026-06-19T20:00:00",
            "2026-06-20T00:00:00",
        ),
    )
]


def legs(rng: Random, count: int = 400) -> list[dict]:
    pick = rng.choice
    premiums = [
        "1",
        "1.0",
        "2",
        "1.5",
        "0.5",
        "3",
        ".25",
        "N/A",
        "1e999",
        "1.5 net",
        "2 lot 7",
        "1,5",
        "-1",
    ]
    edge_case_trades = [" STO\t3\xa0@\t2. ", "@ 4", "", None]
    slots = rng.sample(range(count), count)
    return [
        {
            "leg_id": 1000 + i,
            "portfolio_id": slot % 8 + 1,
            "row_pos": slot // 8,
            "symbol": pick([*TICKERS * 3, None, "", "\xa0", "aa", "AA "]),
            "trade_no": pick([1, 1, 1, 1, 2, 2, 3, 0, -1, None]),
            "position_code": pick(["SC"] * 7 + ["SP", "LC", "LP", "LNG", "sc", None]),
            "is_closed": pick(["Y"] * 3 + [None, "", "N", "y", "Y "]),
            "exp_date": pick(EXPIRIES),
            "strike_price": pick(STRIKES),
            "entry_trade": pick(
                [f"STO 2 Jun-19 $10 C @ {pick(premiums)}"] * 8 + edge_case_trades
            ),
            "entry_fill_time": pick([*TIMESTAMPS, None]),
            "entry_und_price": pick(PRICES),
            "exit_trigger": pick([None, "", "ROLL"]),
            "exit_und_price": pick(PRICES),
            "exit_fill_time": pick([*TIMESTAMPS, None]),
            "exit_trade": pick([None, "", "Expiration", "Assignment"]),
            "guid_lookup": pick([None, "", f"tag{i % 150}"]),
        }
        for i, slot in enumerate(slots)
    ]


def positions(rng: Random, count: int = 360) -> list[dict]:
    pick = rng.choice
    suffixes = [
        "",
        "_1",
        "_2",
        "_3",
        "_9",
        *["_1.1", "_1.2", "_2.1"] * 3,
        "_3.",
        "_ +1 .x",
        "_x",
        "_0",
        "_",
        "_1_2",
    ]
    rows = []
    for i, slot in enumerate(rng.sample(range(count), count)):
        portfolio_id = slot % 9 + 1
        ticker = "DARK" if portfolio_id == 3 else pick([*TICKERS * 4, "", " ", "NEW"])
        row = {
            "row_id": i,
            "portfolio_id": portfolio_id,
            "row_pos": slot // 9,
            "symbol": pick([ticker + pick(suffixes)] * 20 + [None]),
            "position_size": pick(
                ["100", "100", "-2.5", " 3 ", "0", " ", "1,200", "", None]
            ),
            "sc_exp_date": pick(EXPIRIES),
            "sc_strike_price": pick(STRIKES),
            "sc_qty": pick([1, 2, 0, -1, None]),
            "sc_book_date": pick(
                [
                    date(2026, 6, 1),
                    date(2026, 6, 18),
                    date(2026, 5, 22),
                    date(2026, 8, 1),
                    None,
                ]
            ),
            "sc_book_price": pick([*PRICES, 1.25, 0.75, 1e18]),
            "sc_intrinsic_value": pick([0.0] * 6 + [-0.0, 1.0, 1.0, -1.0, None, NAN]),
            "sc_dte": pick([0, 0, 0, 0, -3, 28, None]),
            "eval_date_cell": pick(
                [None] * 4
                + ["", "0", "2026-06-10", "2026-07-10", "2026-02-30", " 2026-06-10"]
            ),
            "ask_override_cell": pick(
                [None] * 4 + ["", " ", "0", "0.004", " 0.05 ", "-1", "5d"]
            ),
            "is_hidden": portfolio_id == 4 or rng.random() < 0.3,
        }
        row |= {
            section.symbol_column: pick(pick([CONTRACTS, EDGE_CASE_CONTRACTS]))
            for section in SECTIONS[1:]
        }
        rows.append(row | {section.target_column: pick(PRICES) for section in SECTIONS})
    return rows


def _make_portfolios() -> list[dict]:
    book_names = [
        "Épargne.xlsm",
        "a.b.xlsx",
        "no extension",
        ".xlsx",
        "_x/y:z*.xlsm",
        "7~50%.xlsx",
        "ΣΟΦΙΑ.xlsx",
    ]
    selections = [
        [{"top_row": 1, "row_count": 1_048_576}],
        [
            {"top_row": 5, "row_count": 10},
            {"top_row": 8, "row_count": 10},
            None,
            {"top_row": None, "row_count": 5},
        ],
        [{"top_row": 4, "row_count": 20}],
        [
            {"top_row": 2**31 - 1, "row_count": 2**31 - 1},
            {"top_row": 9, "row_count": -(2**31)},
        ],
        [],
        None,
        None,
    ]
    defaults = {
        "ledger_book": "ledger.xlsx",
        "snapshot_sheet": 'Open "P"',
        "snapshot_table": "T",
        "first_row": 3,
    }
    return [
        {
            "portfolio_id": portfolio_id,
            "snapshot_book": book_name,
            "selected_areas": areas,
            **defaults,
        }
        for portfolio_id, book_name, areas in zip(
            [1, 2, 3, 4, 5, 6, 77], book_names, selections
        )
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _make_option_chain_rows(rng: Random) -> list[dict]:
    pick, rows = rng.choice, []
    for i in range(30):
        root, expiry, fetched_at = (
            pick(["AA", "BC"]),
            pick([DAY, date(2026, 7, 17)]),
            pick(TIMESTAMPS),
        )
        contracts = [
            symbol
            for symbol in CONTRACTS
            if symbol.startswith(f"{root}{expiry:%y%m%d}")
        ]
        rows += [
            {
                "fetch_id": i,
                "underlying": root,
                "expiry": expiry,
                "fetched_at": fetched_at,
                "side": side,
                "seq": seq,
            }
            | {"contract_symbol": pick([*contracts, None, CONTRACTS[0]])}
            | {name: pick(PRICES) for name in ("bid", "ask", "last_price")}
            for side in ("call", "put")
            for seq in (-1, 0, 63, 64)
        ]
    return rows


def _make_quotes(rng: Random) -> list[dict]:
    valid = [
        '{"previousClose": 9, "lastPrice": 11.25}',
        '{"lastPrice": "N/A", "last_price": " 10 ", "currentPrice": 3}',
        ' {"lastPrice": {"raw": 4}, "regularMarketPrice": true, "previous_close": 0}\n',
        '{"lastPrice": 1e999, "currentPrice": "-1.5e1"}',
    ]
    invalid = [
        *(
            None,
            "",
            "{",
            "[]",
            '[{"lastPrice": 1}]',
            '{"lastPrice": 1} x',
            '{"lastPrice": 1}{}',
            "{'lastPrice': 1}",
        ),
        *(
            '{"LASTPRICE": 1}',
            '{"lastPrice": "12d"}',
            '{"lastPrice": 1},{"lastPrice": 2}',
            '{"a": {"lastPrice": 1}}',
        ),
    ]
    responses = [
        (f"T{i}", payload, TIMESTAMPS[i % 8], None)
        for i, payload in enumerate(valid + invalid)
    ]
    responses += [
        (
            rng.choice(TICKERS),
            rng.choice(valid + invalid),
            rng.choice(TIMESTAMPS),
            rng.choice([None, None, ""]),
        )
        for _ in range(40)
    ]
    responses += [
        ("AA", valid[0], TIMESTAMPS[-1], None),
        ("B.C", valid[1], TIMESTAMPS[-1], None),
    ]
    responses += [("DARK", valid[0], TIMESTAMPS[-1], "timeout")]
    columns = ("ticker", "payload", "fetched_at", "fetch_error")
    return [
        {"quote_id": i, **dict(zip(columns, response))}
        for i, response in enumerate(responses)
    ]


def _make_exports(
    rng: Random, portfolios: list[dict], snapshot: list[dict]
) -> list[dict]:
    pick, exports = rng.choice, []
    times = [
        f"2026-06-{day}T{hour}:00:00"
        for day in (17, 18, 19)
        for hour in (10, 11, 12, 13)
    ]
    for i in range(150):
        portfolio = pick(
            [
                *portfolios[:2] * 4,
                *portfolios,
                {"portfolio_id": 8, "snapshot_book": "x"},
            ]
        )
        book = portfolio["snapshot_book"]
        include_invalid = i % 2
        created = pick(
            [
                *times * 3,
                "2026-06-19T10:00:00.5",
                "2026-06-19T24:00:00",
                "2026-06-19 10:00:00",
                5,
                None,
            ]
        )
        document = {
            "identity": {
                "wkb": pick([book] * 12 + [book.upper(), "other.xlsx", 7]),
                "created": created,
            }
        }
        for section in SECTIONS:
            symbols = [
                row[section.symbol_column]
                for row in snapshot
                if row["portfolio_id"] == 1
            ][:3]
            prices = [1.5, 1.5, 1.5, 2, 0, 1.0005, None] + [
                "1.5",
                True,
                {"raw": [1]},
            ] * include_invalid
            entries = [
                {"symbol": pick([*symbols, 12]), "price": pick(prices)}
                for _ in range(pick([0, 3, 6]))
            ]
            entries = pick([[], [], [None, 3, {}, [1]] * include_invalid]) + entries
            failed = rng.choices([*symbols, None], k=pick([0, 2]))
            summary = {
                "total": len(entries) + len(failed),
                "succeeded": len(entries),
                "failed": len(failed),
            }
            summary = pick(
                [summary | {"failed_symbols": failed}] * 20
                + [summary, None, {"failed_symbols": failed}]
            )
            document[section.key] = pick(
                [{"prices": entries, "summary": summary}] * 90
                + [{"prices": {}}, [4], None]
            )
        text = json.dumps(document, indent=1, ensure_ascii=False)
        exports.append(
            {
                "export_id": i,
                "portfolio_id": portfolio["portfolio_id"],
                "file_name": pick(
                    ["book.json"] * 20 + ["book.json.tmp", "book.JSON", "_ü/1~.json"]
                ),
                "arrived_at": pick(TIMESTAMPS),
                "body": pick(
                    [text] * 40 + ["", text[:-1], text + "]", f"[{text}]", "null"]
                ),
            }
        )
    return exports


def _make_row_edits(rng: Random) -> list[dict]:
    pick = rng.choice
    valid = [
        ("is_closed", "Y"),
        ("notes", ""),
        ("notes", None),
        ("exit_und_price", "1e1"),
        ("exit_und_price", ""),
    ]
    valid += [
        ("exp_date", "2026-01-02"),
        ("exp_date", None),
        ("exit_trade", " x "),
        ("exit_trigger", "STOP"),
    ]
    invalid = [
        ("exit_und_price", " 1"),
        ("exit_und_price", "nan"),
        ("exp_date", "2026-1-2"),
        ("Notes", ""),
        (None, ""),
    ]
    cells = [
        {"column_name": name, "new_value": value} for name, value in valid * 6 + invalid
    ] + [None]
    return [
        {
            "edit_id": i,
            "leg_id": pick([*range(1000, 1020), 5, None]),
            "submitted_at": pick(TIMESTAMPS),
            "cells": pick([rng.choices(cells, k=3)] * 8 + [[], None]),
        }
        for i in range(120)
    ]


def _make_block_edits(rng: Random) -> list[dict]:
    pick = rng.choice

    def make_row() -> dict | None:
        row = {
            "position_size": pick(["1", "", None]),
            "last_price": pick(PRICES),
            "sc_current_ask": pick(PRICES),
        }
        return pick([row, row, None])

    return [
        {
            "block_id": i,
            "portfolio_id": pick([1, 1, 2, 77]),
            "submitted_at": pick(TIMESTAMPS),
            "start_row": pick([0, 1, 2, 3, 36, 37, 40, -1, 2**31 - 1, None]),
            "column_names": pick(
                [None, [], ["last_price"], ["position_size"] * 2, ["b", None, "a", "b"]]
            ),
            "new_rows": pick([[make_row() for _ in range(4)]] * 4 + [[], None]),
        }
        for i in range(80)
    ]


def _make_requests(rng: Random) -> list[dict]:
    pick = rng.choice
    bounds = [None, 0, 3, 49, 50, -1, -10, -500, 2**31 - 1, -(2**31)]
    return [
        {
            "request_id": i,
            "portfolio_id": pick([1, 2, 77]),
            "request_kind": pick(["trade", "trade", "slice", "slice", "Trade"]),
            "symbol": pick([*TICKERS, "aa", "it's", "", "\xa0", None]),
            "trade_no": pick([None, None, 1, 2, 9, 0, -1]),
            "column_names": pick(
                [
                    None,
                    [],
                    ["symbol", "symbol"],
                    ["exit_trade", "is_closed"],
                    ["Symbol"],
                    [None],
                ]
            ),
            "start_row": pick(bounds),
            "end_row": pick(bounds),
        }
        for i in range(200)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick, portfolios, snapshot, ledger = (
        rng.choice,
        _make_portfolios(),
        positions(rng),
        legs(rng),
    )
    legs_with_guid = [
        leg for leg in ledger if leg["guid_lookup"] and leg["portfolio_id"] == 1
    ]
    ledger += [
        leg | {"leg_id": 2000 + i, "row_pos": 50 + i}
        for i, leg in enumerate(legs_with_guid)
    ]
    bars = [
        {
            "bar_id": i,
            "ticker": pick(TICKERS),
            "bar_time": pick(TIMESTAMPS),
            "close_price": pick(PRICES),
        }
        for i in range(80)
    ]
    bars.append(
        {
            "bar_id": 80,
            "ticker": "HALTED",
            "bar_time": TIMESTAMPS[-1],
            "close_price": NAN,
        }
    )
    files = [
        (1, "b", "ÉPARGNE.XLSM"),
        (2, "b", "a.b.xlsx"),
        (2, "a", "A.B.xlsx"),
        (3, "a", "ledger.xlsx "),
    ]
    return {
        "portfolios": portfolios,
        "trade_legs": ledger,
        "snapshot_rows": snapshot,
        "option_chain": _add_duplicates(rng, _make_option_chain_rows(rng)),
        "equity_quotes": _add_duplicates(rng, _make_quotes(rng)),
        "minute_bars": _add_duplicates(rng, bars),
        "price_exports": _make_exports(rng, portfolios, snapshot),
        "book_files": [
            {
                "file_id": i,
                "portfolio_id": portfolio_id,
                "folder": folder,
                "file_name": name,
                "file_bytes": b"",
            }
            for i, (portfolio_id, folder, name) in enumerate(files)
        ],
        "row_edits": _add_duplicates(rng, _make_row_edits(rng)),
        "block_edits": _add_duplicates(rng, _make_block_edits(rng)),
        "read_requests": _make_requests(rng),
        "market_holidays": [
            {"holiday_date": date(2026, 7, 18) - timedelta(days=offset)}
            for offset in range(9)
        ],
    }
