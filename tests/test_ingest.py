"""Landed files: manifest, header-bound loads, drift policies and bronze streams."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import types as T

from tidemark.plans import market, trades
from tidemark.session import new_work_dir
from tidemark.sources import files as file_sources
from tidemark.sources.files import csv_load

DAY1 = ["product_id,product_name,traded_contracts,volume_eur"] + [
    f"P{i},Product {i},{i * 10},{i * 3_000_000_000}" for i in range(8)
]
DAY2 = ["product_id,product_name,traded_contracts,volume_eur,asset_class"] + [
    f"P{i},Product {i},{i * 11},{i * 3_100_000_000},Equity" for i in range(8)
] + ['P8,"Product 8, Weekly",5,7,Index']
DAY3 = ["volume_eur,product_name,product_id,traded_contracts"] + ["1,Swapped,P9,2", ",,,"]


def _write(folder: str, name: str, lines: list[str], mtime: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


@pytest.fixture
def workdir(spark):
    path = _local(new_work_dir(spark, "test-ingest"))
    os.makedirs(path)
    return path


def test_csv_load_binds_by_header_name(spark, workdir):
    _write(workdir, "day1.csv", DAY1, 1_700_000_000)
    _write(workdir, "day3.csv", DAY3, 1_700_200_000)
    rows = {(r.product_id, r.product_name, r.traded_contracts, r.volume_eur) for r in csv_load(spark, workdir).collect()}
    assert ("P9", "Swapped", "2", "1") in rows
    assert (None, None, None, None) in rows
    assert len(rows) == 10


def test_csv_load_with_declared_schema(spark, workdir):
    _write(workdir, "day2.csv", DAY2, 1_700_000_000)
    _write(workdir, "day3.csv", DAY3, 1_700_200_000)
    schema = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("volume_eur", T.LongType())])
    df = csv_load(spark, workdir, schema=schema)
    assert df.columns == ["product_id", "volume_eur", "source_file"]
    rows = {r.product_id: r.volume_eur for r in df.collect()}
    assert rows["P7"] == 21_700_000_000 and rows["P9"] == 1 and rows[None] is None


def test_trade_casts_and_blank_rows(spark):
    df = spark.createDataFrame(
        [("A", "x", " 12 ", "9999999999"), ("B", "y", "n/a", ""), (None, " ", None, "\t"), ("C", "z", "1.5", "-3")],
        ", ".join(f"{c} string" for c in trades.TRADE_COLUMNS),
    )
    cast = {r.product_id: (r.traded_contracts, r.volume_eur) for r in trades.cast_trade_columns(df).collect()}
    assert cast == {"A": (12, 9999999999), "B": (None, None), None: (None, None), "C": (None, -3)}
    assert [r.product_id for r in trades.drop_blank_trade_rows(df).collect()] == ["A", "B", "C"]


def _report_lines(rows):
    header = ",".join(market.BRONZE_SCHEMA.fieldNames())
    out = [header]
    for day, code in rows:
        measures = ["NaN" if i == 0 else ("" if i == 1 else repr(float(i))) for i in range(len(market.MEASURES))]
        out.append(",".join([day, code, "Name", "Cat", "Sub", "G", *measures]))
    return out


def test_medallion_refresh_rerun_changes_nothing(spark, workdir):
    landing, store = f"{workdir}/landing", f"{workdir}/store"
    _write(landing, "s1.csv", _report_lines([("2025-01-02", "A"), ("2025-01-02", "B")]), 1_700_000_000)
    first = dict(market.medallion_refresh(spark, landing, store).collect())
    again = dict(market.medallion_refresh(spark, landing, store).collect())
    assert first == again and first["bronze"] == 2 and first["gold_top_movers"] == 2


def test_refresh_follows_changed_settings(spark, workdir):
    landing, store = f"{workdir}/landing", f"{workdir}/store"
    _write(landing, "s 1+%.csv", _report_lines([("2025-01-02", "A"), ("2025-01-02", "B")]), 1_700_000_000)
    market.medallion_refresh(spark, landing, store)
    counts = dict(market.medallion_refresh(spark, landing, store, excluded=("A",)).collect())
    assert (counts["bronze"], counts["silver_daily_trading"]) == (2, 1)
    assert {r.rule: r.passed_rows for r in market.quality_metrics(spark, store).collect()}["valid_report_date"] == 1


def test_headers_of_any_length_are_found(spark, workdir):
    wide = ",".join(f"column_{i}" for i in range(3000))
    for name, text in {"a.csv": wide + "\r\n1", "b.csv": "one", "c.csv": "", "d.csv": "\nx"}.items():
        _write(workdir, name, [text], 1_700_000_000)
    os.truncate(f"{workdir}/c.csv", 0)
    found = [{r.file_path[-5:]: r.header for r in h.collect()} for h in (file_sources.file_headers(spark, workdir), file_sources._headers_from_text(spark, workdir, "*.csv"))]
    assert found[0] == found[1] == {"a.csv": wide, "b.csv": "one", "d.csv": ""}


def _land_many(folder, files: int) -> list[str]:
    folder.mkdir()
    for i in range(files):
        (folder / f"{i}.csv").write_text(f"product_id,volume_eur\nP{i},{i}\n")
    return [str(folder / f"{i}.csv") for i in range(files)]


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = _land_many(tmp_path / "landing", 100)
    spark.sparkContext.setJobGroup("look-up", "look up the files of a long list")
    try:
        groups = file_sources.group_by_header(file_sources.file_headers(spark, paths).collect())
        assert file_sources.read_csv_by_header(spark, groups, ["product_id"]).count() == 100
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("look-up") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 100


def test_storage_that_only_spark_opens_is_ingested_alike(spark, tmp_path, monkeypatch):
    for module in ("tidemark.streaming.ingest", "tidemark.sources.files"):
        monkeypatch.setattr(f"{module}.python_opens", lambda path: False)
    _land_many(tmp_path / "landing", 3)
    (total,) = trades.landed_trades_refresh(spark, str(tmp_path / "landing"), str(tmp_path / "store")).collect()
    assert (total.row_count, int(total.total_volume_eur)) == (3, 3)
