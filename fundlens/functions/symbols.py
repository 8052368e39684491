"""Ticker symbol and file-name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def clean_symbol(text: Column | str) -> Column:
    """Trim outer white space and upper-case; empty results become NULL.
    Inner characters such as '.', '-' and '/' stay."""
    s = F.upper(strip_ws(text))
    return F.when(s != "", s)


def fund_from_file_name(file_name: Column | str) -> Column:
    """Fund symbol of a holdings file: the upper-cased text before the first '_'."""
    return F.upper(F.substring_index(_col(file_name), "_", 1))
