"""Income and house-price jobs against DuckDB, plus small hand cases."""

from __future__ import annotations

import pytest

from quarry.operators.reshape import clean_wide_sheet, unpivot_years
from quarry.plans import housing as H
from tests.frames import assert_same_rows

CASES = [
    (H.unpivot_income_years, H.UNPIVOT_INCOME_YEARS_SQL),
    (H.income_index, H.INCOME_INDEX_SQL),
    (H.price_index, H.PRICE_INDEX_SQL),
    (H.affordability_panel, H.AFFORDABILITY_PANEL_SQL),
    (H.income_price_regression, H.INCOME_PRICE_REGRESSION_SQL),
    (H.affordability_map, H.AFFORDABILITY_MAP_SQL),
    (H.house_price_period_filter, H.HOUSE_PRICE_PERIOD_FILTER_SQL),
    (H.state_code_lookup, H.STATE_CODE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def _grid(spark, rows):
    width = max(len(r) for r in rows)
    cols = ", ".join(f"c{i} string" for i in range(1, width + 1))
    data = [(i + 1, *(list(r) + [None] * (width - len(r)))) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"row_no int, {cols}")


def test_sheet_keeps_leftmost_repeated_year(spark):
    rows = [["t"], ["t"], ["t"], ["State", "2019", "-", "2017 (a)", "-", "2017", "-"], ["sub"], ["X", "30", "1", "20", "1", "21", "1"]]
    wide = clean_wide_sheet(_grid(spark, rows), n_rows=1)
    assert wide.columns == ["row_no", "state", "2019", "2017"]
    long = sorted(tuple(r) for r in unpivot_years(wide).collect())
    assert long == [("X", 2017, 20.0), ("X", 2019, 30.0)]


def test_clean_sheet_shape(spark, sf001):
    wide = H.clean_income_sheet(spark, sf001)
    assert wide.columns[:4] == ["row_no", "state", "2019", "2018"] and wide.columns[-1] == "1984"
    rows = wide.collect()
    assert [r["row_no"] for r in rows] == list(range(6, 58))


def test_index_is_one_in_base_year(spark, sf001):
    idx = H.income_index(spark, sf001).where("year = 1989 AND income IS NOT NULL AND income <> 0").collect()
    assert idx and all(r["II"] == pytest.approx(1.0) for r in idx)


def test_affordability_small_case(spark):
    sheet = _grid(
        spark,
        [["t"], ["t"], ["t"], ["State", "2019", "-", "1989", "-", "1988"], ["sub"], ["Xland", "80000", "1", "40000", "1", "9"]],
    )
    sheet = sheet.where("row_no <= 6")
    prices = spark.createDataFrame(
        [("XL", 1989, 1, 200.0), ("XL", 2019, 1, 500.0), ("XL", 2019, 2, 900.0), ("XL", 1988, 1, 50.0), ("ZZ", 2019, 1, 1.0)],
        "state string, year int, Q int, HPI double",
    )
    states = spark.createDataFrame([("XL", "Xland")], "code string, name string")
    rows = {r["year"]: r for r in H.affordability_table(sheet, prices, states).collect()}
    assert set(rows) == {1989, 2019}
    assert rows[1989]["II"] == 1.0 and rows[1989]["HPI89"] == 1.0 and rows[1989]["ratio"] == 1.0
    assert rows[2019]["II"] == 2.0 and rows[2019]["HPI89"] == 2.5 and rows[2019]["ratio"] == pytest.approx(0.8)


def test_income_line_of_constant_and_single_years(spark):
    rows = [("up", x, 1 + 0.5 * x) for x in (1.0, 2.0, 4.0)] + [("flat prices", 1.1, y) for y in (1.0, 2.0)]
    rows += [("flat income", x, 1.1) for x in (1.0, 2.0, 2.5)] + [("one", 1.0, 1.0), ("one", None, 2.0), ("none", None, 1.0)]
    found = {r[0]: tuple(r)[1:] for r in H.regress_income(spark.createDataFrame(rows, "state string, HPI89 double, II double")).collect()}
    assert found["up"] == pytest.approx((3, 0.5, 1.0, 1.0))
    assert found["flat prices"] == (2, None, None, None) and found["one"] == (1, None, None, None)
    assert found["flat income"][:3] == pytest.approx((3, 0.0, 1.1)) and found["flat income"][3] is None
    assert "none" not in found
