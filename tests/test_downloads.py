"""Jobs over whole downloads against their DuckDB statements, plus small cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quarry.plans import downloads as D
from quarry.plans import trips as T
from tests.frames import assert_same_rows

CASES = [
    (D.quote_download_changes, D.QUOTE_DOWNLOAD_CHANGES_SQL),
    (D.screen_outcomes, D.SCREEN_OUTCOMES_SQL),
    (D.symbol_year_performance, D.SYMBOL_YEAR_PERFORMANCE_SQL),
    (T.zone_cab_balance, T.ZONE_CAB_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_download_changes_name_what_differs(spark):
    day = dt.date(2020, 1, 2)
    row = lambda folder, offset, close, volume=5: (
        f"avdata/{folder}/ABC.csv", day + dt.timedelta(offset), 1.0, None, math.nan, close, 1.0, volume, 0.0, 1.0
    )
    first = [row("2020-06-30", 0, 1.0), row("2020-06-30", 1, 1.0), row("2020-06-30", 2, 1.0)]
    second = [row("2020-07-31", 1, 2.0, 6), row("2020-07-31", 2, 1.0), row("2020-07-31", 2, 1.0), row("2020-07-31", 3, 1.0)]
    # The third download holds the same rows as the second, in another order.
    third = [("avdata/2020-08-31/ABC.csv", *r[1:]) for r in reversed(second)]
    names = "source_file string, timestamp date, open double, high double, low double, close double, adjusted_close double, volume long, dividend_amount double, split_coefficient double"
    found = D.download_changes(spark.createDataFrame(first + second + third, names)).orderBy("timestamp").collect()
    assert [(r.download_day, (r.timestamp - day).days, r.previous_day, r.change, r.changed_columns) for r in found] == [
        (dt.date(2020, 7, 31), 0, dt.date(2020, 6, 30), "dropped", None),
        (dt.date(2020, 7, 31), 1, dt.date(2020, 6, 30), "revised", "close,volume"),
        (dt.date(2020, 7, 31), 3, dt.date(2020, 6, 30), "added", None),
    ]


def test_years_multiply_to_the_whole_return(spark, sf001, duck):
    years = D.symbol_year_performance(spark, sf001).toPandas()
    whole = duck.execute("WITH " + D._LATEST_SQL + """
        SELECT ticker, last(v ORDER BY "timestamp") / first(v ORDER BY "timestamp") FROM (
          SELECT ticker, "timestamp", max(adjusted_close) AS v FROM latest
          WHERE adjusted_close > 0 AND NOT isnan(adjusted_close) GROUP BY ALL) GROUP BY ticker""").fetchall()
    product = (1 + years.total_return).groupby(years.ticker).prod()
    assert all(math.isclose(product[ticker], value, rel_tol=1e-9) for ticker, value in whole)
