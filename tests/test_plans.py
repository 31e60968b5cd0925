"""Physical plan checks: relational jobs stay in the JVM, never window over
an unpartitioned table, and push filters and column lists to the scan."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from quarry.plans import housing, quotes, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _jobs():
    for module in (quotes, trips, housing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"] and not name.startswith("_"):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = sorted(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_and_no_unpartitioned_window(spark, data_root, name, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not re.search(r"Window \[.*\], \[\], \[", plan), name


def test_anomalies_use_a_window_not_a_self_join(spark, sf001):
    plan = _plan(quotes.price_anomalies(spark, sf001))
    assert "Join" not in plan and "Window" in plan
    assert plan.count("FileScan") == 1


def test_screens_push_filters_and_prune_columns(spark, sf001):
    plan = _plan(trips.filter_high_fare(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThanOrEqual(fare_amount,1000.0)]" in plan
    scan = next(line for line in _plan(trips.monthly_trip_revenue(spark, sf001)).splitlines() if "FileScan" in line)
    assert "VendorID" not in scan and "congestion_surcharge" not in scan
