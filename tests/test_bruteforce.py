"""Queries without a SQL statement, checked against plain-Python versions
over small inputs, and hand-built cases with odd rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
import yaml

from fundlens.plans import positions, reference_data
from fundlens.sources.tables import ticker_aliases
from tests.oracle import duckdb_rows


def _clean(s):
    if s is None:
        return None
    s = s.strip().upper()
    return s or None


def _yaml_items(body):
    doc = yaml.load(body, Loader=yaml.BaseLoader)
    items = doc.get("tickers") if isinstance(doc, dict) else None
    return [i if isinstance(i, str) else None for i in items] if isinstance(items, list) else []


def _text_items(body):
    return [ln.strip() for ln in body.replace("\r\n", "\n").replace("\r", "\n").split("\n") if ln.strip()]


WATCHLIST_SCHEMA = "watchlist_id bigint, name string, format string, body string, updated_at timestamp"


@pytest.fixture(scope="module")
def made_up_watchlists(spark):
    # Made-up watchlists for the test: YAML with comments, quotes, empty
    # items, words YAML 1.1 would read as booleans, numbers with leading
    # zeros, a document without the key, and text bodies with padding,
    # blank lines, mixed line breaks and repeats.
    t = dt.datetime
    rows = [
        (1, "core", "yaml", "# core list\ntickers:\n  - aaa\n  - ON\n  - '0788'\n  - 0788\n  -\n"
                            "  - \" bbb \"\n  - NO\n  - aaa # again\n", t(2025, 8, 1)),
        (2, "core", "yaml", "tickers:\n  - ccc\n  - AAA\n", t(2025, 8, 2)),
        (3, "other", "yaml", "symbols:\n  - XXX\n", t(2025, 8, 1)),
        (4, "plain", "text", "AAA\n\n  BBB \r\nccc\rAAA\n\n", t(2025, 8, 1)),
        (5, "empty", "text", "\n \n", t(2025, 8, 1)),
    ]
    return spark.createDataFrame(rows, WATCHLIST_SCHEMA)


def _follow(links, start):
    seen, node, hops = set(), start, 0
    while node in links:
        if node in seen:
            return None, None
        seen.add(node)
        node, hops = links[node], hops + 1
    return node, hops


def test_alias_chains_match_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = ticker_aliases(spark, base).collect()
    best = {}
    for r in rows:
        key = (-r.added_on.toordinal(), r.ticker)
        if r.alias not in best or key < best[r.alias][0]:
            best[r.alias] = (key, r.ticker)
    links = {a: t for a, (_, t) in best.items()}
    got = {r.alias: (r.canonical, r.hops) for r in reference_data.ticker_alias_resolution_query(spark, base).collect()}
    assert got == {a: _follow(links, a) for a in links}


def test_alias_cycles_resolve_to_null(spark):
    # Made-up alias table: a chain of three hops, a two-alias cycle, a chain
    # leading into the cycle, and an alias with two targets.
    d = dt.date
    rows = [("A", "B", "x", d(2025, 1, 1)), ("B", "C", "x", d(2025, 1, 1)), ("C", "D", "x", d(2025, 1, 1)),
            ("X", "Y", "x", d(2025, 1, 1)), ("Y", "X", "x", d(2025, 1, 1)), ("W", "X", "x", d(2025, 1, 1)),
            ("M", "OLD", "x", d(2025, 1, 1)), ("M", "NEW", "x", d(2025, 2, 1))]
    df = spark.createDataFrame(rows, "alias string, ticker string, source string, added_on date")
    got = {r.alias: (r.canonical, r.hops) for r in reference_data.resolve_aliases(df).collect()}
    assert got == {"A": ("D", 3), "B": ("D", 2), "C": ("D", 1), "X": (None, None), "Y": (None, None),
                   "W": (None, None), "M": ("NEW", 1)}


def test_approx_holder_count_is_close(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    exact = dict(duckdb_rows(
        "WITH latest AS (SELECT file_name, max(landed_at) l FROM holdings_text GROUP BY 1) "
        "SELECT ticker, count(DISTINCT upper(split_part(h.file_name, '_', 1))) FROM holdings_text h "
        "JOIN latest ON h.file_name = latest.file_name AND h.landed_at = latest.l "
        "WHERE ticker IS NOT NULL GROUP BY ticker", base))
    got = {r.ticker: r.holders for r in positions.approx_holder_count_query(spark, base).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_error(spark, data_dir):
    from fundlens.plans.common_sql import COMMON_CTES

    base = os.path.join(data_dir, "sf0.01")
    rows = duckdb_rows(COMMON_CTES + """
        SELECT CASE WHEN trim(sector) IS NULL OR trim(sector) IN ('', '-') THEN 'Unknown' ELSE trim(sector) END,
               date, market_value FROM clean WHERE date IS NOT NULL AND market_value IS NOT NULL""", base)
    groups = defaultdict(list)
    for s, d, v in rows:
        groups[(s, d)].append(v)
    got = {(r.sector, r.date): r for r in positions.approx_position_quantiles_query(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values, start=1) if v == val]
            assert ranks, (key, q, val)
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_strict_date_parse_fails_on_malformed_text(spark):
    from fundlens.functions import parse_dmy_date_strict

    good = spark.createDataFrame([("1-8-2025",), ("02-09-2025",), (None,)], "t string")
    assert [r.d for r in good.select(parse_dmy_date_strict("t").alias("d")).collect()] == [
        dt.date(2025, 8, 1), dt.date(2025, 9, 2), None]
    bad = spark.createDataFrame([("31-02-2025",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_dmy_date_strict("t")).collect()
