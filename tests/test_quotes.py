"""Quote jobs against their DuckDB statements at sf0.01, plus small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from quarry.operators.series import flag_change_anomalies
from quarry.plans import quotes as Q
from tests.frames import assert_same_rows

CASES = [
    (Q.price_anomalies, Q.PRICE_ANOMALIES_SQL),
    (Q.anomaly_context, Q.ANOMALY_CONTEXT_SQL),
    (Q.anomaly_market_days, Q.ANOMALY_MARKET_DAYS_SQL),
    (Q.quote_file_quality_report, Q.QUOTE_FILE_QUALITY_REPORT_SQL),
    (Q.change_mean_stddev, Q.CHANGE_MEAN_STDDEV_SQL),
    (Q.price_features, Q.PRICE_FEATURES_SQL),
    (Q.series_lag, Q.SERIES_LAG_SQL),
    (Q.quote_date_parts, Q.QUOTE_DATE_PARTS_SQL),
    (Q.filter_low_open, Q.FILTER_LOW_OPEN_SQL),
    (Q.filter_up_days, Q.FILTER_UP_DAYS_SQL),
    (Q.quote_row_counts, Q.QUOTE_ROW_COUNTS_SQL),
    (Q.quote_screen_export, Q.QUOTE_SCREEN_EXPORT_SQL),
    (Q.quote_up_days_export, Q.QUOTE_UP_DAYS_EXPORT_SQL),
    (Q.symbol_open_stats, Q.SYMBOL_OPEN_STATS_SQL),
    (Q.join_group_stats, Q.JOIN_GROUP_STATS_SQL),
    (Q.source_path_parts, Q.SOURCE_PATH_PARTS_SQL),
    (Q.symbol_manifest, Q.SYMBOL_MANIFEST_SQL),
    (Q.listing_coverage, Q.LISTING_COVERAGE_SQL),
    (Q.quote_current_merge, Q.QUOTE_CURRENT_MERGE_SQL),
    (Q.split_adjusted_anomalies, Q.SPLIT_ADJUSTED_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_distinct_symbols_close_to_exact(spark, sf001, duck):
    got = {r["timestamp"]: r["n_symbols"] for r in Q.approx_distinct_symbols_per_day(spark, sf001).collect()}
    exact = dict(
        duck.execute(
            r"""SELECT "timestamp", count(DISTINCT regexp_replace(regexp_replace(source_file, '^.*/', ''),
                '\.csv$', '')) FROM quotes GROUP BY 1"""
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(got[d] > 0 for d in got)
    within = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within >= 0.95 * len(exact)


def _series(spark, values):
    start = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [Row(ticker="T", timestamp=start + dt.timedelta(days=i), open=float(v)) for i, v in enumerate(values)]
    )


def test_anomaly_small_cases(spark):
    # 40 rows of 100 with one 200 at index 20: changes at 6 (+100) and 20 (-100).
    values = [100.0] * 40
    values[20] = 200.0
    rows = flag_change_anomalies(_series(spark, values), "ticker", "timestamp").orderBy("timestamp").collect()
    assert [(r["timestamp"] - dt.date(2020, 1, 1)).days for r in rows] == [6, 20]
    assert [r["change"] for r in rows] == [100.0, -100.0]
    assert rows[0]["mean"] == pytest.approx(0.0)
    assert rows[0]["stddev"] == pytest.approx(28.284271, rel=1e-6)
    # A flat series, and one with a single change, give nothing.
    assert flag_change_anomalies(_series(spark, [5.0] * 20), "ticker", "timestamp").count() == 0
    assert flag_change_anomalies(_series(spark, list(range(15))), "ticker", "timestamp").count() == 0


def test_correction_and_sudden_rise_are_told_apart(spark):
    # A made-up series: a spike that falls back, then a rise that stays.
    values = [50.0] * 100 + [90.0] + [50.0] * 99 + [95.0] * 14
    rows = Q.anomalies_in_context(_series(spark, values), k=2.0).collect()
    days = {(r["timestamp"] - dt.date(2020, 1, 1)).days: (r["change_before"], r["change"], r["opposite"]) for r in rows}
    assert days[100] == (40.0, -40.0, True) and days[199] == (0.0, 45.0, False)


def test_anomaly_plan_has_one_exchange_and_no_python(spark, sf001):
    df = Q.price_anomalies(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("+- Sort [") + plan.count(") Sort [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_is_not_an_anomaly_once_adjusted(spark):
    from quarry.operators.series import split_adjusted

    # A made-up series: flat at 100, then a 2:1 split halves the price.
    start = dt.date(2020, 1, 1)
    rows = [
        Row(ticker="T", timestamp=start + dt.timedelta(days=i), open=100.0 if i < 150 else 50.0,
            split_coefficient=2.0 if i == 150 else 1.0)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows)
    assert flag_change_anomalies(df, "ticker", "timestamp").count() == 14
    adjusted = split_adjusted(df, "ticker", "timestamp")
    assert {r["adjusted_open"] for r in adjusted.collect()} == {50.0}
    assert flag_change_anomalies(adjusted, "ticker", "timestamp", "adjusted_open").count() == 0


QUOTE_ROW = "source_file string, timestamp date, open double, high double, low double, close double, adjusted_close double, volume long, dividend_amount double, split_coefficient double"


def _quote(file, day, open=2.0, high=3.0, low=1.0, close=2.0, volume=10):
    return (file, day and dt.date(2020, 1, day), open, high, low, close, close, volume, 0.0, 1.0)


def test_quote_file_faults(spark):
    nan = float("nan")
    rows = [_quote("a", d) for d in (1, 2, 6)] + [_quote("a", 2), _quote("a", 2, open=2.5), _quote("a", 6, volume=None)]
    rows += [_quote("b", 3, high=1.5), _quote("b", 3, high=1.5), _quote("b", 4, open=nan, close=0.5), _quote("b", 7, high=nan, low=None)]
    rows += [_quote("c", 5), _quote("d", None)]
    found = {r[0]: tuple(r)[1:] for r in Q.check_quote_files(spark.createDataFrame(rows, QUOTE_ROW)).collect()}
    day = lambda d: dt.date(2020, 1, d)
    # Trading days are 1 to 7: "a" lacks 3, 4 and 5, "b" lacks 5 and 6.
    assert found == {
        "a": (6, 1, 2, 1, 0, day(1), day(6), 3),
        "b": (4, 1, 0, 2, 3, day(3), day(7), 2),
        "c": (1, 0, 0, 0, 0, day(5), day(5), 0),
        "d": (1, 0, 0, 1, 0, None, None, 0),
    }


def test_series_files_carry_symbol_and_date(spark, tmp_path):
    header = "timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient\n"
    files = {
        "2020-06-30/BRK.B": ["2020-01-03,3,3,3,3,3,30,0,1", "2020-01-02,2,2,2,2,2,20,0,1", "2020-01-02,2,2,2,2,2,20,0,1"],
        "2020-12-31/BRK.B": ["2020-01-02,9,2,2,2,2,20,0,1"],
        "2020-12-31/a+": ["2020-02-30,,,,,,,,", "soon,1,1,1,1,1,1,1,1"],
    }
    for name, lines in files.items():
        path = tmp_path / "raw" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(header + "\n".join(lines) + "\n")
    found = Q.export_symbol_series(spark, f"{tmp_path}/raw/*/*.csv", f"{tmp_path}/series").collect()
    assert sorted((r["symbol"], r["timestamp"], r["date"], r["open"]) for r in found if r["date"]) == [
        ("BRK.B", "2020-01-02", dt.date(2020, 1, 2), 2.0), ("BRK.B", "2020-01-02", dt.date(2020, 1, 2), 2.0),
        ("BRK.B", "2020-01-02", dt.date(2020, 1, 2), 9.0), ("BRK.B", "2020-01-03", dt.date(2020, 1, 3), 3.0),
    ]
    assert sorted((r["symbol"], r["timestamp"], r["open"]) for r in found if not r["date"]) == [("a+", "2020-02-30", None), ("a+", "soon", 1.0)]
    written = [path.read_text().splitlines() for path in (tmp_path / "series").glob("*/part-*.csv")]
    assert len(written) == 3 and all(lines[0].startswith("symbol,date,timestamp,open") for lines in written)
    assert all(lines[1:] == sorted(lines[1:]) for lines in written if "BRK.B" in lines[1])
