"""Column expressions used by every job. All run inside the JVM (no Python UDFs)."""

from fundlens.functions.dates import (
    local_date,
    parse_dmy_date,
    parse_dmy_date_strict,
    utc_date,
)
from fundlens.functions.money import MONEY_DECIMAL, parse_money
from fundlens.functions.symbols import clean_symbol, fund_from_file_name, strip_ws

__all__ = [
    "MONEY_DECIMAL",
    "clean_symbol",
    "fund_from_file_name",
    "local_date",
    "parse_dmy_date",
    "parse_dmy_date_strict",
    "strip_ws",
    "utc_date",
]
