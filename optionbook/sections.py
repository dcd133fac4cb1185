"""The five priced sections of a position: equity and four option leg types."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Section(NamedTuple):
    """A section's symbol and price columns in the snapshot, and the quote side used to price it."""

    key: str
    symbol_column: str
    target_column: str
    symbol_header: str
    target_header: str
    quote_side: str | None


# Section names and sheet headers as they appear in price documents. Short legs are valued at the
# ask (the cost to buy back) and long legs at the bid (the proceeds from selling).
SECTIONS = (
    Section("equity", "symbol", "last_price", "Symbol", "Last Price", None),
    Section(
        "short_calls",
        "sc_symbol",
        "sc_current_ask",
        "SC Symbol",
        "SC Current Ask",
        "ask",
    ),
    Section(
        "short_puts",
        "sp_symbol",
        "sp_current_ask",
        "SP Symbol",
        "SP Current Ask",
        "ask",
    ),
    Section(
        "long_calls",
        "lc_symbol",
        "lc_contract_value",
        "LC Symbol",
        "LC Contract Value",
        "bid",
    ),
    Section(
        "long_puts",
        "lp_symbol",
        "lp_contract_value",
        "LP Symbol",
        "LP Contract Value",
        "bid",
    ),
)
EQUITY, SHORT_CALLS = SECTIONS[:2]
OPTION_SECTIONS = SECTIONS[1:]


def get_option_sections(keys: Iterable[str] | None = None) -> tuple[Section, ...]:
    """Return the requested option sections in ``SECTIONS`` order, or all four if ``keys`` is None."""
    if keys is None:
        return OPTION_SECTIONS
    requested_keys = set(keys)
    unknown_keys = requested_keys - {section.key for section in OPTION_SECTIONS}
    if unknown_keys or not requested_keys:
        valid_keys = [section.key for section in OPTION_SECTIONS]
        raise ValueError(
            f"Leg types must be among {valid_keys}, got {sorted(requested_keys)}"
        )
    return tuple(
        section for section in OPTION_SECTIONS if section.key in requested_keys
    )
