"""Model jobs: closed-form small cases, a NumPy check of the ridge solution,
and the laws each result must satisfy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.models.clustering import kmeans_elbow as elbow_curve
from quarry.models.clustering import cluster_cost, cluster_profile, cluster_silhouette, kmeans_assign
from quarry.models.classification import score_predicted_values, tree_classify
from quarry.models.features import assemble_features, cached, index_features, index_labels
from quarry.models.regression import glm_fit
from quarry.plans import models as M
from quarry.plans.trips import with_pickup
from tests.frames import assert_same_rows


def _xy(spark):
    return assemble_features(
        spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double"),
        ["x"],
        "y",
    )


def test_glm_small_case_without_penalty(spark):
    model = glm_fit(_xy(spark), reg=0.0)
    assert model.coefficients[0] == pytest.approx(0.6) and model.intercept == pytest.approx(2.2)
    s = model.summary
    assert s.deviance == pytest.approx(2.4) and s.nullDeviance == pytest.approx(6.0)
    assert s.dispersion == pytest.approx(0.8) and s.aic == pytest.approx(16.519539, rel=1e-6)
    assert s.coefficientStandardErrors[0] == pytest.approx(0.282843, rel=1e-5)
    assert s.pValues[0] == pytest.approx(0.124027, rel=1e-5)


def test_glm_small_case_with_penalty(spark):
    model = glm_fit(_xy(spark), reg=0.3)
    assert model.coefficients[0] == pytest.approx(0.4710, rel=1e-3)
    assert model.intercept == pytest.approx(2.586973, rel=1e-6)
    assert model.summary.deviance == pytest.approx(2.566387, rel=1e-6)
    assert model.summary.aic == pytest.approx(16.854691, rel=1e-6)


def _fare_arrays(duck):
    rows = duck.execute(
        r"""SELECT trip_distance, CAST(hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS DOUBLE),
                   CAST(passenger_count AS DOUBLE), tip_amount, total_amount
            FROM taxi_trips
            WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
              AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND passenger_count IS NOT NULL
              AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
              AND total_amount IS NOT NULL AND NOT isnan(total_amount)"""
    ).fetchall()
    a = np.array(rows, dtype=float)
    return a[:, :4], a[:, 4]


def test_ridge_fit_matches_closed_form(spark, sf001, duck):
    x, y = _fare_arrays(duck)
    c_mat = np.cov(x, rowvar=False, bias=True)
    c_vec = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(4)])
    s = y.std()
    b = np.linalg.solve(c_mat + (0.3 / s) * np.diag(np.diag(c_mat)), c_vec)
    intercept = y.mean() - b @ x.mean(axis=0)
    got = {r["term"]: r["coefficient"] for r in M.glm_ridge_fit(spark, sf001).collect()}
    for name, value in zip(M.FARE_FEATURES, b):
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-6)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-4)


def test_fit_summary_formulas(spark, sf001):
    r = M.glm_fit_summary(spark, sf001).first()
    resid = M.glm_residuals(spark, sf001)
    dev = resid.agg(F.sum(F.col("residual") ** 2)).first()[0]
    assert r["deviance"] == pytest.approx(dev, rel=1e-6)
    assert r["residual_dof"] == r["n"] - 5 and r["residual_dof_null"] == r["n"] - 1
    assert r["dispersion"] == pytest.approx(dev / (r["n"] - 5), rel=1e-6)
    aic = r["n"] * (np.log(2 * np.pi * dev / r["n"]) + 1) + 2 + 10
    assert r["aic"] == pytest.approx(aic, rel=1e-6)


def test_coefficient_tests_shape(spark, sf001):
    rows = M.glm_coefficient_tests(spark, sf001).collect()
    assert [r["term"] for r in rows] == [*M.FARE_FEATURES, "intercept"]
    assert all(r["std_error"] > 0 and 0 <= r["p_value"] <= 1 for r in rows)


def test_tuning_and_scores(spark, sf001):
    table = M.glm_tune(spark, sf001).collect()
    assert len(table) == 4 and sum(r["chosen"] for r in table) == 1
    chosen = next(r for r in table if r["chosen"])
    assert chosen["validation_rmse"] == min(r["validation_rmse"] for r in table)
    out = M.fare_regression(spark, sf001).first()
    complete = M.fare_table(spark, sf001).count()
    assert out["n_train"] + out["n_test"] == complete
    assert out["reg_param"] in (0.1, 0.01)
    test = M.fare_parts(spark, sf001).where("part = 'test'")
    sd = test.agg(F.stddev_samp(M.FARE_LABEL)).first()[0]
    assert out["rmse"] <= 1.05 * sd
    score = M.regression_score(spark, sf001).first()
    assert score["n_test"] == out["n_test"] and score["rmse"] <= 1.05 * sd


def test_label_and_category_indexing_small_cases(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (10,)], "v int")
    model, table = index_labels(df, "v")
    assert list(model.labels) == ["1", "10", "2"]
    x = spark.createDataFrame([(-1.0, 1.0), (0.0, 2.0), (5.0, 3.0), (5.0, 4.0), (0.0, 5.0)], "x double, y double")
    x = VectorAssembler(inputCols=["x", "y"], outputCol="raw_features").transform(x)
    _, codes = index_features(x, ["x", "y"])
    rows = sorted((r["feature"], r["value"], r["code"]) for r in codes.collect() if r["feature"] == "x")
    assert rows == [("x", -1.0, 1), ("x", 0.0, 0), ("x", 5.0, 2)]
    assert codes.where("feature = 'y'").first()["code"] is None


def test_rate_labels_match_sql(spark, sf001, duck):
    sql = M.INDEX_RATE_LABELS_SQL
    assert_same_rows(M.index_rate_labels(spark, sf001), duck, sql)


def test_tree_laws(spark, sf001):
    r = M.rate_code_classification(spark, sf001).first()
    assert r["depth"] <= 5 and r["num_nodes"] <= 63 and r["num_nodes"] % 2 == 1
    preds = M.tree_classify(spark, sf001)
    assert preds.count() == r["n_test"]
    top = preds.groupBy("label").count().orderBy(F.desc("count")).first()["count"]
    assert r["accuracy"] >= top / r["n_test"] - 1e-9
    s = M.tree_summary(spark, sf001).first()
    assert s["num_features"] == 3 and s["num_classes"] == M.index_rate_labels(spark, sf001).count()


def _points(spark, pts):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)


def test_kmeans_and_silhouette_small_cases(spark):
    df = _points(spark, [(0, 0), (0, 2), (10, 0), (10, 2)])
    model, labelled = kmeans_assign(df, 2, seed=1)
    centers = sorted(tuple(map(float, c)) for c in model.clusterCenters())
    assert centers == [(0.0, 1.0), (10.0, 1.0)]
    assert cluster_cost(df, ["x", "y"], centers).first()["cost"] == pytest.approx(4.0)
    assert cluster_silhouette(labelled).first()["silhouette"] == pytest.approx(0.960784, rel=1e-5)
    three = _points(spark, [(0, 0), (0, 2), (10, 0)]).withColumn("cluster", F.when(F.col("x") > 5, 1).otherwise(0))
    assert cluster_silhouette(three).first()["silhouette"] == pytest.approx(0.640513, rel=1e-5)


def test_many_predicted_values_are_scored(spark):
    ids = spark.range(12_000)
    rows = ids.select(F.lpad(F.col("id").cast("string"), 5, "0").alias("label")).withColumn("prediction", F.col("label"))
    score = score_predicted_values(rows, "label", "prediction").first()
    assert (score["n"], score["accuracy"]) == (12_000, 1.0) and score["r"] == pytest.approx(1.0)
    # Indexes: b 0, a 1, c 2 (only predicted).
    few = spark.createDataFrame([("b", "b"), ("b", "c"), ("a", "a")], "label string, prediction string")
    assert score_predicted_values(few, "label", "prediction").first()["r"] == pytest.approx(np.corrcoef([0, 0, 1], [0, 2, 1])[0, 1])


def test_models_do_not_depend_on_the_partition_layout(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet").where("payment_type IN (1, 2)")
    table = assemble_features(trips, ["trip_distance", "fare_amount", "tip_amount"], label="payment_type").select("features", (F.col("label") - 1).alias("label"))
    found = []
    for parts in (1, 4, 8):
        rows = table.repartition(parts)
        centres = np.array(kmeans_assign(rows, 5, seed=3)[0].clusterCenters())
        with cached(rows) as kept:
            tree = tree_classify(kept, kept, ["1", "2"], label="label")[0].toDebugString.split("\n", 1)[1]
        found.append((centres, tree))
    for centres, tree in found[1:]:
        assert np.allclose(centres, found[0][0]) and tree == found[0][1]


def test_trip_clusters_are_nearest_and_centres_are_means(spark, sf001):
    labelled = M.trip_clusters(spark, sf001)
    centres = {(r["cluster"], r["feature"]): r["value"] for r in M.kmeans_centers(spark, sf001).collect()}
    k = max(c for c, _ in centres) + 1
    feats = M.TRIP_CLUSTER_FEATURES
    table = [[centres[(i, f)] for f in feats] for i in range(k)]
    pdf = labelled.toPandas()
    x = pdf[feats].to_numpy(dtype=float)
    d = ((x[:, None, :] - np.array(table)[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), pdf["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    complete = with_pickup(spark.read.parquet(f"{sf001}/taxi_trips.parquet")).withColumn("m", F.month("pickup_time"))
    n = complete.where(
        "pickup_hour IS NOT NULL AND m IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) "
        "AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)"
    ).count()
    assert len(pdf) == n


def _profile_by_numpy(x, labels, centres):
    rows = {}
    for i, c in enumerate(centres):
        own = x[labels == i]
        others = [np.linalg.norm(np.subtract(c, o)) for j, o in enumerate(centres) if j != i]
        rows[i] = {
            "size": len(own),
            "means": list(own.mean(axis=0)) if len(own) else [None] * x.shape[1],
            "stddevs": list(own.std(axis=0, ddof=1)) if len(own) > 1 else [None] * x.shape[1],
            "within_ss": float(((own - np.array(c)) ** 2).sum()),
            "nearest": min(others) if others else None,
        }
    return rows


def _assert_profile(out, cols, expected):
    assert sorted(r["cluster"] for r in out) == sorted(expected)
    for r in out:
        e = expected[r["cluster"]]
        assert r["size"] == e["size"]
        assert r["within_ss"] == pytest.approx(e["within_ss"], rel=1e-9, abs=1e-9)
        assert r["nearest_center_distance"] == pytest.approx(e["nearest"], rel=1e-12)
        for c, m, s in zip(cols, e["means"], e["stddevs"]):
            assert r[f"mean_{c}"] == (None if m is None else pytest.approx(m, rel=1e-9))
            assert r[f"stddev_{c}"] == (None if s is None else pytest.approx(s, rel=1e-9, abs=1e-9))


def test_cluster_profile_small_case(spark):
    # Made-up points: a repeated point, a one-point cluster and a centre
    # with no points at all.
    pts = [(0.0, 0.0, 0), (0.0, 0.0, 0), (2.0, 0.0, 0), (10.0, 10.0, 1), (11.0, 9.0, 1), (-5.0, 4.0, 2)]
    centres = [[0.5, 0.0], [10.5, 9.5], [-5.0, 4.0], [100.0, 100.0]]
    df = spark.createDataFrame(pts, "x double, y double, cluster int")
    out = cluster_profile(df, ["x", "y"], centres).collect()
    x = np.array([p[:2] for p in pts])
    labels = np.array([p[2] for p in pts])
    _assert_profile(out, ["x", "y"], _profile_by_numpy(x, labels, centres))
    empty = next(r for r in out if r["cluster"] == 3)
    assert empty["size"] == 0 and empty["within_ss"] == 0.0 and empty["mean_x"] is None


def test_trip_cluster_profile_against_labelled_trips(spark, sf001):
    feats = M.TRIP_CLUSTER_FEATURES
    pdf = M.trip_clusters(spark, sf001).toPandas()
    centres_rows = {(r["cluster"], r["feature"]): r["value"] for r in M.kmeans_centers(spark, sf001).collect()}
    k = max(c for c, _ in centres_rows) + 1
    centres = [[centres_rows[(i, f)] for f in feats] for i in range(k)]
    expected = _profile_by_numpy(pdf[feats].to_numpy(dtype=float), pdf["cluster"].to_numpy(), centres)
    out = M.trip_cluster_profile(spark, sf001).collect()
    _assert_profile(out, feats, expected)
    assert sum(r["size"] for r in out) == len(pdf)


def test_elbow_laws(spark, sf001):
    rows = M.kmeans_elbow(spark, sf001).collect()
    assert [r["k"] for r in rows] == list(range(2, 20))
    assert all(r["cost"] >= 0 and r["n_fit"] > 0 and r["n_score"] > 0 for r in rows)


def test_elbow_costs_do_not_depend_on_the_layout(spark):
    rows = spark.range(3000).selectExpr("double(id * 7919 % 613) AS a", "double(id * id % 101) AS b")
    table = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    curves = [elbow_curve(table.repartition(n), table, ["a", "b"], ks=(3, 8)).orderBy("k").collect() for n in (1, 5)]
    assert [r["n_fit"] for r in curves[0]] == [3000, 3000]
    assert [r["cost"] for r in curves[0]] == pytest.approx([r["cost"] for r in curves[1]], rel=1e-9)


def test_price_clusters_laws(spark, sf001):
    per = M.kmeans_assign_prices(spark, sf001).collect()
    rows = M.price_clusters(spark, sf001)
    assert sum(r["size"] for r in per) == rows.count()
    costs = dict(rows.groupBy("cluster").agg(F.sum("dist_sq")).collect())
    for r in per:
        assert r["cost"] == pytest.approx(costs[r["cluster"]], rel=1e-9)


def test_borough_clusters_rows(spark, sf001):
    out = M.borough_clusters(spark, sf001)
    assert out.select("cluster").distinct().count() <= 4
    assert out.where("pu_borough IS NULL OR do_borough IS NULL").count() == 0


def test_feature_chain_applies_to_new_rows(spark, sf001):
    out = M.feature_stage_chain(spark, sf001)
    kinds = dict(out.groupBy("applied_to").count().collect())
    assert set(kinds) == {"fit_rows", "new_rows"}
    means = out.where("applied_to = 'fit_rows'").select(F.posexplode("scaled")).groupBy("pos").agg(F.avg("col")).collect()
    assert all(abs(m[1]) < 1e-6 for m in means)


def test_assembled_features_match_sql(spark, sf001, duck):
    sql = M.ASSEMBLE_TRIP_FEATURES_SQL
    got = sorted((r["label"], tuple(r["features"])) for r in M.assemble_trip_features(spark, sf001).collect())
    want = sorted((r[0], tuple(r[1])) for r in duck.execute(sql).fetchall())
    assert got == want


def test_calendar_gains_learn_from_the_past_only(spark, sf001):
    changes = M.price_changes(spark, sf001)
    predicted = M.predict_gains(changes)
    rows = predicted.collect()
    days = [r[0] for r in changes.select("timestamp").distinct().orderBy("timestamp").collect()]
    held = days[len(days) - 3 * len(days) // 10 :]
    assert {r["timestamp"] for r in rows} == set(held)
    assert len({(r["timestamp"], r["predicted_gain"]) for r in rows}) == len(held)
    # Opens from the first test day on change no prediction.
    later = changes.withColumn("gained", F.when(F.col("ended") >= held[0], ~F.col("gained")).otherwise(F.col("gained")))
    again = {(r["timestamp"], r["predicted_gain"]) for r in M.predict_gains(later).collect()}
    assert again == {(r["timestamp"], r["predicted_gain"]) for r in rows}
    n, accuracy, common = M.gain_accuracy(predicted).first()
    assert n == len(rows) and accuracy == pytest.approx(np.mean([r["gained"] == r["predicted_gain"] for r in rows]))
    assert 0.5 <= common <= 1


def test_calendar_gains_find_a_yearly_pattern(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(d) for d in range(2_000)]
    rows = [("A", d, d + dt.timedelta(20), d.month <= 6, d.day, d.month, d.timetuple().tm_yday) for d in days]
    table = spark.createDataFrame(rows, "ticker string, timestamp date, ended date, gained boolean, day_of_month int, month int, day_of_year int")
    assert M.gain_accuracy(M.predict_gains(table)).first()["accuracy"] > 0.99
    assert M.predict_gains(table.limit(0)).collect() == []
