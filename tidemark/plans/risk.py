"""Risk metrics of daily closing prices, per ticker and for a portfolio.

Method: historical simulation over the ``period_days`` calendar days ending
at the latest day in the table.

* close per (ticker, day): the latest published print, ties by the larger
  close; days whose resolved close is NULL are dropped
* daily return ``r = close / previous close - 1`` (first window day: none)
* volatility ``stddev_samp(r) * sqrt(252)``
* Sharpe ratio ``avg(r) / stddev_samp(r) * sqrt(252)``, risk-free rate 0,
  NULL when the deviation is 0 or undefined
* value at risk ``-quantile(r, 1 - confidence)``, linear interpolation
  between order statistics
* maximum drawdown ``max(1 - close / running maximum close)``

Resolving prints is an aggregate (``max_by``), so a ticker with many prints
is pre-aggregated before the shuffle.  After the window filter each ticker
has at most ``period_days`` rows, which bounds every per-ticker window and
percentile.  The portfolio series has one row per window day, also bounded
by ``period_days``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

TRADING_DAYS = 252
PERIOD_DAYS = 90
CONFIDENCE_LEVEL = 0.95
PORTFOLIO = "PORTFOLIO"
# Tickers that a task compares with as many others, of which it takes some at a time.
BLOCK_TICKERS = 1024
TICKERS_AT_ONCE = 256

METHODOLOGY = (
    "historical simulation over the last {period} calendar days: daily simple returns; "
    "value at risk is the negated {q:g} quantile of returns (linear interpolation); "
    "volatility and Sharpe ratio annualised with sqrt(252), risk-free rate 0; "
    "maximum drawdown from the running peak"
)


def methodology(period_days: int, confidence_level: float) -> str:
    return METHODOLOGY.format(period=period_days, q=round(1 - confidence_level, 10))


def resolved_closes(prices: DataFrame) -> DataFrame:
    """One close per (ticker, day): the latest print, ties by larger close."""
    return (
        prices.groupBy("ticker", "day")
        .agg(F.max_by("close", F.struct("published_at", "close")).alias("close"))
        .filter(F.col("close").isNotNull())
    )


def window_closes(prices: DataFrame, period_days: int, ticker: str | None = None) -> DataFrame:
    """Resolved closes of the ``period_days`` days ending at the table's
    latest day, with each day's return and running peak."""
    latest = prices.agg(F.max("day")).scalar()
    closes = resolved_closes(prices if ticker is None else prices.filter(F.col("ticker") == ticker))
    recent = closes.filter((F.col("day") > F.date_sub(latest, period_days)) & (F.col("day") <= latest))
    by_day = Window.partitionBy("ticker").orderBy("day")
    return recent.select(
        "ticker",
        "day",
        "close",
        (F.try_divide(F.col("close"), F.lag("close").over(by_day)) - 1).alias("r"),
        F.max("close").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("peak"),
    )


def _metrics(returns_col: str, drawdown: F.Column, confidence_level: float) -> list:
    r = F.col(returns_col)
    sd = F.stddev_samp(r)
    annual = math.sqrt(TRADING_DAYS)
    return [
        F.count(r).alias("n_returns"),
        (-F.percentile(r, 1 - confidence_level)).alias("value_at_risk"),
        F.when((sd != 0) & sd.isNotNull(), F.avg(r) / sd * annual).alias("sharpe_ratio"),
        F.max(drawdown).alias("max_drawdown"),
        (sd * annual).alias("volatility"),
    ]


def risk_metrics(
    prices: DataFrame,
    period_days: int = PERIOD_DAYS,
    confidence_level: float = CONFIDENCE_LEVEL,
    ticker: str | None = None,
) -> DataFrame:
    """Per ticker: value at risk, Sharpe ratio, maximum drawdown, volatility."""
    rows = window_closes(prices, period_days, ticker)
    drawdown = 1 - F.try_divide(F.col("close"), F.col("peak"))
    return rows.groupBy("ticker").agg(*_metrics("r", drawdown, confidence_level)).withColumn(
        "methodology", F.lit(methodology(period_days, confidence_level))
    )


def portfolio_risk_metrics(
    prices: DataFrame,
    period_days: int = PERIOD_DAYS,
    confidence_level: float = CONFIDENCE_LEVEL,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The same metrics for a portfolio of all tickers, named PORTFOLIO.

    Default weights are equal: each day's portfolio return is the mean of
    that day's ticker returns.  Given weights are renormalised over the
    tickers that have a return on the day.  Wealth starts at 1 and grows by
    ``1 + p`` per day; drawdown is measured from its running peak, the
    starting 1 included.
    """
    rows = window_closes(prices, period_days).filter(F.col("r").isNotNull())
    if weights:
        w = F.coalesce(*[F.when(F.col("ticker") == t, F.lit(float(v))) for t, v in weights.items()], F.lit(0.0))
        daily = rows.groupBy("day").agg((F.sum(F.col("r") * w) / F.sum(w)).alias("p"))
    else:
        daily = rows.groupBy("day").agg(F.avg("r").alias("p"))
    # One row per window day: a window over the whole series is bounded.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    wealth = daily.withColumn("wealth", F.exp(F.sum(F.log1p("p")).over(running)))
    peaked = wealth.withColumn("peak", F.greatest(F.lit(1.0), F.max("wealth").over(running)))
    drawdown = F.greatest(F.lit(0.0), 1 - F.col("wealth") / F.col("peak"))
    return peaked.agg(*_metrics("p", drawdown, confidence_level)).select(
        F.lit(PORTFOLIO).alias("ticker"),
        "n_returns",
        "value_at_risk",
        "sharpe_ratio",
        F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"),
        "volatility",
        F.lit(methodology(period_days, confidence_level)).alias("methodology"),
    )


def value_at_risk_backtest(prices: DataFrame, period_days: int = PERIOD_DAYS, confidence_level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Each day's return against the value at risk known from the days before.

    A day is tested when the ticker has a return on it, returns in the
    ``period_days`` days before it, and a price that long ago or longer.  Days
    whose close is not a finite positive number are left out from the start.
    A window holds one row per day of a ticker.
    """
    # NaN and infinity are larger than any finite number.
    closes = resolved_closes(prices).filter((F.col("close") > 0) & (F.col("close") <= sys.float_info.max))
    by_day = Window.partitionBy("ticker").orderBy("day")
    returns = closes.select(
        "ticker",
        "day",
        F.unix_date("day").cast("bigint").alias("_number"),
        (F.col("close") / F.lag("close").over(by_day) - 1).alias("daily_return"),
        F.min("day").over(by_day).alias("_first"),
    )
    before = Window.partitionBy("ticker").orderBy("_number").rangeBetween(-period_days, -1)
    known = returns.withColumn("value_at_risk", -F.percentile("daily_return", 1 - confidence_level).over(before))
    tested = known.filter((F.col("_first") <= F.date_sub("day", period_days)) & F.col("daily_return").isNotNull() & F.col("value_at_risk").isNotNull())
    breach = F.col("daily_return") < -F.col("value_at_risk") - 1e-9
    return tested.select("ticker", "day", "daily_return", "value_at_risk", breach.alias("breach"))


def _common_moves(x: np.ndarray, y: np.ndarray) -> tuple[float, float | None]:
    """Covariance and correlation of two tickers' returns on their common days."""
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    moves = (x.min() < x.max()) and (y.min() < y.max())
    u, v = x - x.mean(), y - y.mean()
    return (u @ v) / (len(x) - 1), (u @ v) / np.sqrt((u @ u) * (v @ v)) if moves else None


def _block_correlations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every ticker of one block with every ticker of another, or of the same, as matrices."""
    rows = pa.Table.from_batches(list(batches))
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    coded = rows["ticker"].combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    # Python compares text by code points, which is the order of its UTF-8 bytes.
    place = np.empty(len(names), dtype=np.int64)
    place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    ticker, block = place[coded.indices.to_numpy()], rows["block"].to_numpy()
    day = np.unique(rows["day"].to_numpy(), return_inverse=True)[1]
    returns = np.full((len(names), day.max() + 1), np.nan)
    returns[ticker, day] = rows["r"].to_numpy()
    names = np.array(sorted(names), dtype=object)
    known = ~np.isnan(returns)
    # Returns too large to be squared are compared pair by pair.
    extreme = (np.abs(np.where(known, returns, 0)) > 1e100).any(axis=1)
    plain = np.where(known & ~extreme[:, None], returns, 0)
    plain = np.where(known, plain - (plain.sum(axis=1) / known.sum(axis=1))[:, None], 0)
    known = known.astype(float)
    right = np.unique(ticker[block == high])
    left = np.unique(ticker[block == low])
    for rest in np.split(left, range(TICKERS_AT_ONCE, len(left), TICKERS_AT_ONCE)):
        n = known[rest] @ known[right].T
        a, b = np.nonzero((n >= 2) & ((rest[:, None] < right) if low == high else True))
        if not len(a):
            continue
        count = n[a, b]
        x, y = (m[a, b] for m in (plain[rest] @ known[right].T, known[rest] @ plain[right].T))
        xx, yy = (m[a, b] for m in ((plain[rest] ** 2) @ known[right].T, known[rest] @ (plain[right] ** 2).T))
        covariance = ((plain[rest] @ plain[right].T)[a, b] - x * y / count) / (count - 1)
        spread_x, spread_y = xx - x * x / count, yy - y * y / count
        # Hardly any movement on the common days: sums of squares can't tell it from none.
        unsure = (spread_x <= 1e-6 * xx) | (spread_y <= 1e-6 * yy) | extreme[rest[a]] | extreme[right[b]]
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = covariance * (count - 1) / np.sqrt(spread_x * spread_y)
        null = np.zeros(len(a), dtype=bool)
        for i in np.flatnonzero(unsure):
            with np.errstate(all="ignore"):
                covariance[i], exact = _common_moves(returns[rest[a[i]]], returns[right[b[i]]])
            null[i], correlation[i] = exact is None, exact or 0.0
        first, second = np.minimum(rest[a], right[b]), np.maximum(rest[a], right[b])
        columns = [pa.array(names[first], pa.string()), pa.array(names[second], pa.string()), pa.array(count.astype(np.int64)), pa.array(covariance), pa.array(correlation, mask=null)]
        yield pa.RecordBatch.from_arrays(columns, names=["ticker_a", "ticker_b", "n_days", "covariance", "correlation"])


def ticker_correlations(prices: DataFrame) -> DataFrame:
    """How the daily returns of every two tickers move together on their common days.

    Every pair is asked for, so tickers are compared in blocks: a task gets the
    returns of two blocks and finds all of their pairs by products of matrices.
    """
    closes = resolved_closes(prices).filter((F.col("close") > 0) & (F.col("close") <= sys.float_info.max))
    change = F.col("close") / F.lag("close").over(Window.partitionBy("ticker").orderBy("day")) - 1
    returns = closes.select(F.unix_date("day").alias("day"), "ticker", change.alias("r")).dropna()
    blocks = F.ceil(prices.agg(F.approx_count_distinct("ticker")).scalar() / BLOCK_TICKERS)
    rows = returns.withColumn("block", F.pmod(F.xxhash64("ticker"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = rows.select("ticker", "day", "r", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("low", "high").applyInArrow(_block_correlations, "ticker_a string, ticker_b string, n_days long, covariance double, correlation double")


def run_ticker_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_correlations(table_scan(spark, tables_dir, "daily_prices"))


def run_value_at_risk_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_at_risk_backtest(table_scan(spark, tables_dir, "daily_prices"))


def run_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_metrics(table_scan(spark, tables_dir, "daily_prices"))


def run_portfolio_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_risk_metrics(table_scan(spark, tables_dir, "daily_prices"))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_WINDOW_SQL = f"""
WITH ranked AS (
  SELECT ticker, day, close, row_number() OVER (
    PARTITION BY ticker, day ORDER BY published_at DESC, close DESC NULLS LAST) AS rn
  FROM daily_prices
), last_day AS (SELECT max(day) AS l FROM daily_prices),
w AS (
  SELECT ticker, day, close FROM ranked, last_day
  WHERE rn = 1 AND close IS NOT NULL AND day > l - {PERIOD_DAYS} AND day <= l
), ret AS (
  SELECT ticker, day, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS r,
    max(close) OVER (PARTITION BY ticker ORDER BY day ROWS UNBOUNDED PRECEDING) AS peak
  FROM w
)"""

_METRICS_SQL = """
  CAST(count({r}) AS BIGINT) AS n_returns,
  -quantile_cont({r}, {q}) AS value_at_risk,
  CASE WHEN stddev_samp({r}) = 0 OR stddev_samp({r}) IS NULL THEN NULL
       ELSE avg({r}) / stddev_samp({r}) * sqrt(252) END AS sharpe_ratio,
  {dd} AS max_drawdown,
  stddev_samp({r}) * sqrt(252) AS volatility"""

RISK_METRICS_SQL = f"""{_WINDOW_SQL}
SELECT ticker, {_METRICS_SQL.format(r="r", q=round(1 - CONFIDENCE_LEVEL, 10), dd="max(1 - close / peak)")},
  '{methodology(PERIOD_DAYS, CONFIDENCE_LEVEL)}' AS methodology
FROM ret GROUP BY ticker
"""

PORTFOLIO_RISK_METRICS_SQL = f"""{_WINDOW_SQL},
daily AS (SELECT day, avg(r) AS p FROM ret WHERE r IS NOT NULL GROUP BY day),
wealth AS (SELECT day, p, exp(sum(ln(1 + p)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING)) AS wealth FROM daily),
peaked AS (SELECT *, greatest(1.0, max(wealth) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING)) AS peak FROM wealth)
SELECT 'PORTFOLIO' AS ticker,
  {_METRICS_SQL.format(r="p", q=round(1 - CONFIDENCE_LEVEL, 10), dd="coalesce(max(greatest(0.0, 1 - wealth / peak)), 0.0)")},
  '{methodology(PERIOD_DAYS, CONFIDENCE_LEVEL)}' AS methodology
FROM peaked
"""

VALUE_AT_RISK_BACKTEST_SQL = """
WITH closes AS (
  SELECT ticker, day, close FROM daily_prices
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY published_at DESC, close DESC NULLS LAST) = 1
), returns AS (
  SELECT ticker, day, close / lag(close) OVER w - 1 AS r, min(day) OVER w AS first_day
  FROM closes WHERE isfinite(close) AND close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY day)
), known AS (
  SELECT a.ticker, a.day, a.r, -quantile_cont(b.r, 0.05) AS value_at_risk
  FROM returns a JOIN returns b ON a.ticker = b.ticker AND b.day BETWEEN a.day - 90 AND a.day - 1
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL AND a.first_day <= a.day - 90 GROUP BY ALL
)
SELECT ticker, day, r AS daily_return, value_at_risk, r < -value_at_risk - 1e-9 AS breach FROM known
"""

TICKER_CORRELATIONS_SQL = """
WITH closes AS (
  SELECT ticker, day, close FROM daily_prices
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY published_at DESC, close DESC NULLS LAST) = 1
), returns AS (
  SELECT ticker, day, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS r
  FROM closes WHERE isfinite(close) AND close > 0
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days, covar_samp(a.r, b.r) AS covariance,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.ticker < b.ticker AND a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
