"""Reference SQL shared by the queries' own SQL statements (DuckDB dialect).

Each query module appends a SELECT to COMMON_CTES; the statements read the
landed tables registered as views under their own names and state, in
plain SQL, what the DataFrame code computes. Tests compare the two.
"""


def _money(c: str) -> str:
    stripped = f"replace(replace({c}, '$', ''), ',', '')"
    return (f"CASE WHEN regexp_matches({stripped}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN try_cast({stripped} AS DECIMAL(24,6)) END")


DMY_DATE_SQL = ("CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
                "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END")

COMMON_CTES = f"""
WITH latest AS (
  SELECT file_name, max(landed_at) AS landed_at FROM holdings_text GROUP BY file_name
), cur AS (
  SELECT DISTINCT h.* FROM holdings_text h
  JOIN latest l ON h.file_name = l.file_name AND h.landed_at = l.landed_at
), clean AS (
  SELECT file_name, line_no, landed_at,
         upper(split_part(file_name, '_', 1)) AS fund,
         {DMY_DATE_SQL.format(c='date_text')} AS date,
         date_text, ticker, name, sector, asset_class,
         {_money('market_value')} AS market_value,
         {_money('weight')} AS weight,
         {_money('notional_value')} AS notional_value,
         {_money('quantity')} AS quantity,
         weight AS weight_text, cusip, isin, sedol
  FROM cur
), positions AS (
  SELECT fund, ticker, date,
         CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
         CAST(sum(market_value) AS DECIMAL(38,6)) AS market_value
  FROM clean WHERE fund IS NOT NULL AND ticker IS NOT NULL AND date IS NOT NULL
  GROUP BY fund, ticker, date
), deltas AS (
  SELECT *, CAST(quantity - lag(quantity) OVER (PARTITION BY fund, ticker ORDER BY date) AS DECIMAL(38,6)) AS delta
  FROM positions
), keyed_bars AS (
  SELECT upper(trim(ticker)) AS sym, CAST(timezone(exchange_tz, bar_time) AS DATE) AS bdate, *
  FROM price_bars WHERE trim(ticker) <> ''
), ranked_bars AS (
  SELECT *,
         row_number() OVER (PARTITION BY sym, bdate ORDER BY (close IS NULL), fetched_at DESC, ticker, bar_time) AS rn,
         count(DISTINCT fetched_at) OVER (PARTITION BY sym, bdate) AS versions
  FROM keyed_bars
), bars AS (
  SELECT sym AS ticker, bdate AS date, open, high, low, close, adj_close, volume, source, fetched_at, versions
  FROM ranked_bars WHERE rn = 1 AND close IS NOT NULL
), asof_prices AS (
  SELECT p.fund, p.ticker, p.date, p.quantity, p.market_value, b.close, b.date AS price_date
  FROM positions p ASOF LEFT JOIN bars b ON upper(trim(p.ticker)) = b.ticker AND p.date >= b.date
), flows AS (
  SELECT d.fund, d.ticker, d.date, d.quantity, d.delta, a.close,
         CAST(d.delta AS DOUBLE) * a.close AS product
  FROM deltas d JOIN asof_prices a ON d.fund = a.fund AND d.ticker = a.ticker AND d.date = a.date
), prints AS (
  SELECT DISTINCT * FROM trades
)
"""
