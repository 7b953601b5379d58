"""Risk metrics and document search, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import risk, search


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_risk_metrics_match_sql(spark, scale):
    folder = tables_dir(scale)
    prices = spark.read.parquet(f"{folder}/daily_prices.parquet")
    assert_same_rows(risk.risk_metrics(prices).collect(), duckdb_rows(risk.RISK_METRICS_SQL, folder, ["daily_prices"]))
    assert_same_rows(
        risk.portfolio_risk_metrics(prices).collect(), duckdb_rows(risk.PORTFOLIO_RISK_METRICS_SQL, folder, ["daily_prices"])
    )


PRICE_SCHEMA = "ticker string, day date, close double, currency string, published_at timestamp_ntz"


def _quantile(values, q):
    s = sorted(values)
    pos = (len(s) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def test_risk_metrics_brute_force(spark):
    start = dt.date(2026, 1, 1)
    closes = [100, 102, 99, 97, 103, 101, 104, 98, 100, 105]
    rows = [("T", start + dt.timedelta(days=i), float(c), "EUR", dt.datetime(2026, 1, 1)) for i, c in enumerate(closes)]
    # A corrected print replaces the first one; a NULL close day is dropped.
    rows.append(("T", start, 90.0, "EUR", dt.datetime(2026, 2, 1)))
    rows.append(("T", start + dt.timedelta(days=3), None, "EUR", dt.datetime(2026, 2, 1)))
    got = risk.risk_metrics(spark.createDataFrame(rows, PRICE_SCHEMA), period_days=30).first()
    series = [90.0] + [float(c) for c in closes[1:3]] + [float(c) for c in closes[4:]]
    returns = [b / a - 1 for a, b in zip(series, series[1:])]
    sd = statistics.stdev(returns)
    peak, worst = series[0], 0.0
    for c in series:
        peak = max(peak, c)
        worst = max(worst, 1 - c / peak)
    assert got.n_returns == len(returns)
    assert math.isclose(got.volatility, sd * math.sqrt(252), rel_tol=1e-9)
    assert math.isclose(got.sharpe_ratio, statistics.mean(returns) / sd * math.sqrt(252), rel_tol=1e-9)
    assert math.isclose(got.value_at_risk, -_quantile(returns, 0.05), rel_tol=1e-9)
    assert math.isclose(got.max_drawdown, worst, rel_tol=1e-9)


def test_portfolio_of_one_ticker_equals_ticker(spark):
    prices = spark.read.parquet(f"{tables_dir()}/daily_prices.parquet")
    ticker = prices.select("ticker").orderBy("ticker").first().ticker
    one = prices.filter(prices.ticker == ticker)
    a = risk.risk_metrics(one).first()
    p = risk.portfolio_risk_metrics(one).first()
    assert p.ticker == "PORTFOLIO" and p.n_returns == a.n_returns
    for field in ["value_at_risk", "sharpe_ratio", "max_drawdown", "volatility"]:
        assert math.isclose(p[field], a[field], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("tag", ["AML", None])
def test_search_matches_sql(spark, scale, tag):
    folder = tables_dir(scale)
    docs = spark.read.parquet(f"{folder}/compliance_docs.parquet")
    got = [tuple(r)[:5] for r in search.search_documents(docs, search.QUERY, tag, 10).collect()]
    assert_same_rows(got, duckdb_rows(search.bm25_sql(search.QUERY, tag, 10), folder, ["compliance_docs"]))


DOC_SCHEMA = "doc_id bigint, regulation string, title string, body string, updated_at timestamp_ntz"


def test_search_brute_force(spark):
    # Made-up guidance notes.
    bodies = {
        1: "Report suspicious activity above the threshold. Suspicious!",
        2: "Threshold reporting: report_threshold is one token? no, two.",
        3: "Nothing relevant here at all.",
        4: "SUSPICIOUS activity; activity report.",
    }
    rows = [(k, "AML", f"t{k}", v, dt.datetime(2026, 1, 1)) for k, v in bodies.items()]
    rows.append((5, "aml", "t5", "suspicious suspicious suspicious", dt.datetime(2026, 1, 1)))
    got = search.search_documents(spark.createDataFrame(rows, DOC_SCHEMA), "Suspicious report, threshold", "AML", 10).collect()

    import re

    toks = {k: [t for t in re.split(r"[^\w]|_", v.lower()) if t] for k, v in bodies.items()}
    n, avgdl = len(toks), sum(map(len, toks.values())) / len(toks)
    terms = ["suspicious", "report", "threshold"]
    df = {t: sum(t in d for d in toks.values()) for t in terms}
    scores = {}
    for k, d in toks.items():
        s = 0.0
        for t in terms:
            tf = d.count(t)
            if tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(d) / avgdl))
        if s > 0:
            scores[k] = s
    expected = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r.search_rank, r.doc_id) for r in got] == [(i + 1, k) for i, (k, _) in enumerate(expected)]
    for r, (_, s) in zip(got, expected):
        assert math.isclose(r.score, s, rel_tol=1e-12)
        assert r.excerpt
