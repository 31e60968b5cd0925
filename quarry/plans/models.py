"""Model jobs: fare regression, rate-code classification, and clustering of
trips and trading days, with their results as tables.

Train/test splits are keyed hash ranges of each row's own values
(:func:`quarry.operators.sampling.random_split`), so they do not depend on
partitioning and survive task retries unchanged. Fitted models stay in
memory; everything reported is a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.classification import classification_score, predict_classes as fit_tree_predict
from quarry.models.classification import tree_classify as fit_tree, tree_summary as tree_row
from quarry.models.clustering import assigned_distance, cluster_profile, kmeans_assign, kmeans_centers as center_rows
from quarry.models.clustering import kmeans_elbow as elbow_curve
from quarry.functions.calendar import date_parts
from quarry.functions.measures import keyed_uniform
from quarry.models.features import (
    assemble_features,
    cached,
    feature_pipeline,
    features_as_array,
    index_features,
    index_labels,
    persisted,
)
from quarry.models.moments import Moments, fit_line, moments_by, no_rows, tune
from quarry.models.regression import (
    glm_coefficient_tests as coefficient_tests,
    glm_fit,
    glm_fit_summary as fit_summary,
    glm_residuals as residuals,
)
from quarry.operators.filters import drop_incomplete
from quarry.operators.joins import join_zones
from quarry.operators.sampling import random_split, sample_fraction
from quarry.operators.series import series_change, series_lag
from quarry.plans.quotes import current_quotes
from quarry.plans.trips import TRIP_KEY, with_pickup
from quarry.sources.tables import read_table

# Predictors of the fare model, in feature-vector order, and its target.
FARE_FEATURES = ["trip_distance", "pickup_hour", "passenger_count", "tip_amount"]
FARE_LABEL = "total_amount"
# Predictors of the rate-code tree and its target.
RATE_FEATURES = ["trip_distance", "pickup_hour", "passenger_count"]
RATE_LABEL = "RateCodeID"
# Features of the trip clustering.
TRIP_CLUSTER_FEATURES = ["pickup_hour", "pickup_month", "trip_distance", "congestion_surcharge"]
# Features of the trading-day clustering.
PRICE_CLUSTER_FEATURES = ["open", "volume", "dividend_amount"]
# Where a day lies in its month and year.
CALENDAR_FEATURES = ["day_of_month", "month", "day_of_year"]
SPLIT_SEED = 12345
RIDGE = 0.3

logger = logging.getLogger(__name__)


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_pickup(read_table(spark, base_dir, "taxi_trips"))


# ---------------------------------------------------------------- regression

def fare_table(spark: SparkSession, base_dir: str, keep=("source_file", "tpep_pickup_datetime")) -> DataFrame:
    """Trips complete in the fare predictors and target, as a model table."""
    return assemble_features(_trips(spark, base_dir), FARE_FEATURES, FARE_LABEL, keep=list(keep))


def fare_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete fare rows and the ``part`` each plays: ``fit`` or ``validate``
    (80/20 of the train split) or ``test``, by keyed draws."""
    complete = drop_incomplete(_trips(spark, base_dir), [*FARE_FEATURES, FARE_LABEL])
    tagged = random_split(complete, [0.9, 0.1], SPLIT_SEED, TRIP_KEY, names=["train", "test"])
    tuning = F.when(keyed_uniform(SPLIT_SEED + 1, TRIP_KEY) < 0.8, "fit").otherwise("validate")
    return tagged.withColumn("part", F.when(F.col("split") == "test", "test").otherwise(tuning))


def fare_moments(spark: SparkSession, base_dir: str) -> tuple[Moments, Moments, Moments]:
    """Moments of the fit, validation and test rows of the fare model."""
    parts = moments_by(fare_parts(spark, base_dir), "part", [*FARE_FEATURES, FARE_LABEL])
    return tuple(parts.get(part, no_rows(len(FARE_FEATURES) + 1)) for part in ("fit", "validate", "test"))


def assemble_trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fare model table: ``label`` and the unscaled predictor array."""
    return features_as_array(fare_table(spark, base_dir, keep=())).select("label", "features")


def glm_ridge_fit(spark: SparkSession, base_dir: str, reg: float = RIDGE) -> DataFrame:
    """Coefficients of the ridge-penalised fare model, intercept last."""
    rows = drop_incomplete(_trips(spark, base_dir), [*FARE_FEATURES, FARE_LABEL]).withColumn("part", F.lit(0))
    line = fit_line(moments_by(rows, "part", [*FARE_FEATURES, FARE_LABEL])[0], reg)
    terms = [*zip(FARE_FEATURES, map(float, line.weights)), ("intercept", line.intercept)]
    return spark.createDataFrame(terms, "term string, coefficient double")


def glm_coefficient_tests(spark: SparkSession, base_dir: str, reg: float = RIDGE) -> DataFrame:
    """Standard error, t and p of each term of the penalised fare model."""
    with persisted(fare_table(spark, base_dir, keep=())) as table:
        return coefficient_tests(spark, glm_fit(table, reg=reg), FARE_FEATURES)


def glm_fit_summary(spark: SparkSession, base_dir: str, reg: float = RIDGE) -> DataFrame:
    """Dispersion, deviances, degrees of freedom and AIC of the fare model."""
    with persisted(fare_table(spark, base_dir, keep=())) as table:
        return fit_summary(spark, glm_fit(table, reg=reg))


def glm_residuals(spark: SparkSession, base_dir: str, reg: float = RIDGE) -> DataFrame:
    """Each modelled trip with its prediction and residual."""
    table = fare_table(spark, base_dir)
    model = glm_fit(table, reg=reg)
    return residuals(model, table).select("source_file", "tpep_pickup_datetime", "label", "prediction", "residual")


def glm_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE of four (penalty, intercept) settings on the train
    split, the lowest marked chosen."""
    fit, validate, _ = fare_moments(spark, base_dir)
    settings = tune(fit, validate)
    best = min(settings, key=lambda s: s[2])
    return spark.createDataFrame(
        [(*s, s is best) for s in settings],
        "reg_param double, fit_intercept boolean, validation_rmse double, chosen boolean",
    )


def regression_score(spark: SparkSession, base_dir: str, reg: float = RIDGE) -> DataFrame:
    """The ridge fare model fitted on train and scored on test rows."""
    fit, validate, test = fare_moments(spark, base_dir)
    line = fit_line(fit + validate, reg)
    return spark.createDataFrame([(test.n, line.rmse(test), line.correlation(test))], "n_test long, rmse double, r double")


def fare_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune on train, refit the best setting on all train rows, and score
    on held-out test rows, all from one pass over the trips."""
    fit, validate, test = fare_moments(spark, base_dir)
    reg, intercept, _ = min(tune(fit, validate), key=lambda s: s[2])
    train = fit + validate
    line = fit_line(train, reg, intercept)
    return spark.createDataFrame(
        [(reg, intercept, train.n, test.n, line.rmse(test), line.correlation(test))],
        "reg_param double, fit_intercept boolean, n_train long, n_test long, rmse double, r double",
    )


def fare_model_by_month(spark: SparkSession, base_dir: str, month: int = 1, reg: float = RIDGE) -> DataFrame:
    """The fare model of one month's file, scored on every monthly file.

    Tells whether a model fitted early in the year still holds later. Late
    trips count in their file. Without rows to fit, predictions are NULL.
    """
    rows = drop_incomplete(_trips(spark, base_dir), [*FARE_FEATURES, FARE_LABEL])
    files = moments_by(rows, "source_file", [*FARE_FEATURES, FARE_LABEL])
    first = next((m for file, m in files.items() if file.endswith(f"yellow_tripdata_2019-{month:02d}.csv")), None)
    line = first and fit_line(first, reg)
    scored = [(file, m.n, float(m.mean[-1]), line and line.mean_prediction(m), line and line.rmse(m)) for file, m in files.items()]
    return spark.createDataFrame(scored, "source_file string, n long, mean_label double, mean_prediction double, rmse double")


# ---------------------------------------------------------------- classification

def _one_row(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A one-row result computed now, so cached inputs can be released."""
    return spark.createDataFrame(df.collect(), df.schema)


def rate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips complete in the rate-code label and predictors, with the
    predictors packed into ``raw_features``."""
    complete = drop_incomplete(_trips(spark, base_dir), [RATE_LABEL, *RATE_FEATURES])
    table = complete.select(RATE_LABEL, *TRIP_KEY, *RATE_FEATURES)
    return VectorAssembler(inputCols=RATE_FEATURES, outputCol="raw_features").transform(table)


def _rate_indexers(table: DataFrame):
    """Label and category indexers fitted on all complete rows, so no class
    is unseen after the split; with their tables."""
    label_model, label_table = index_labels(table, RATE_LABEL)
    feature_model, feature_table = index_features(table, RATE_FEATURES)
    return label_model, label_table, feature_model, feature_table


def _rate_split(table: DataFrame, label_model, feature_model) -> tuple[DataFrame, DataFrame]:
    """Indexed rows split 70/30 by a keyed draw."""
    indexed = feature_model.transform(label_model.transform(table))
    tagged = random_split(indexed, [0.7, 0.3], SPLIT_SEED, TRIP_KEY, names=["train", "test"])
    return tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


def _rate_model_inputs(spark: SparkSession, base_dir: str):
    table = rate_table(spark, base_dir)
    label_model, label_table, feature_model, feature_table = _rate_indexers(table)
    train, test = _rate_split(table, label_model, feature_model)
    return label_model, label_table, feature_table, train, test


def index_rate_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate-code classes coded by falling frequency, ties in text order."""
    _, table, _, _, _ = _rate_model_inputs(spark, base_dir)
    return table.select(F.col(RATE_LABEL).cast("int").alias(RATE_LABEL), "n", "label_index")


def index_categorical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rate-code predictors are categorical, and their codes."""
    return _rate_model_inputs(spark, base_dir)[2]


def _fit_rate_tree(spark: SparkSession, base_dir: str):
    """The tree fitted on cached rows, and its lazy held-out predictions."""
    with cached(rate_table(spark, base_dir)) as table:
        label_model, _, feature_model, _ = _rate_indexers(table)
        train, _ = _rate_split(table, label_model, feature_model)
        model, _ = fit_tree(train, train.limit(0), list(label_model.labels))
    _, test = _rate_split(rate_table(spark, base_dir), label_model, feature_model)
    return fit_tree_predict(model, test, list(label_model.labels))


def tree_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out trips with their rate code and the tree's predicted code."""
    _, predictions = _fit_rate_tree(spark, base_dir)
    return predictions.select(
        "trip_distance",
        "pickup_hour",
        "passenger_count",
        F.col(RATE_LABEL).alias("label"),
        F.col("predicted_value").cast("int").alias("predicted_label"),
    )


def tree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, node, class and feature counts of the rate-code tree."""
    model, _ = _fit_rate_tree(spark, base_dir)
    return tree_row(model, spark)


def rate_code_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy, error and class-index correlation of the tree."""
    with cached(rate_table(spark, base_dir)) as table:
        label_model, _, feature_model, _ = _rate_indexers(table)
        train, test = _rate_split(table, label_model, feature_model)
        model, predictions = fit_tree(train, test, list(label_model.labels))
        scores = classification_score(predictions, "label_index", "prediction").select(
            "accuracy",
            "error",
            "r",
            F.lit(int(model.depth)).alias("depth"),
            F.lit(int(model.numNodes)).alias("num_nodes"),
            F.col("n").alias("n_test"),
        )
        return _one_row(spark, scores)


# ---------------------------------------------------------------- clustering

def trip_cluster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips complete in the clustering features, as a model table."""
    trips = _trips(spark, base_dir).withColumn("pickup_month", F.month("pickup_time"))
    return assemble_features(trips, TRIP_CLUSTER_FEATURES, keep=["tpep_pickup_datetime", "source_file", *TRIP_KEY[2:]])


def _trip_model(spark: SparkSession, base_dir: str, k: int = 10):
    return kmeans_assign(trip_cluster_table(spark, base_dir), k)


def trip_clusters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every complete trip with its k-means cluster (k = 10)."""
    _, labelled = _trip_model(spark, base_dir, k)
    return labelled.select(
        "tpep_pickup_datetime",
        "source_file",
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("pickup_month").cast("int").alias("pickup_month"),
        "trip_distance",
        "congestion_surcharge",
        "cluster",
    )


def kmeans_centers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Centres of the trip clustering, one row per cluster and feature."""
    model, _ = _trip_model(spark, base_dir, k)
    return center_rows(spark, [list(c) for c in model.clusterCenters()], TRIP_CLUSTER_FEATURES)


def trip_cluster_profile(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """How the k = 10 trip clusters differ: per cluster its size, the mean
    and spread of each feature, its within-cluster cost and how far its
    centre lies from the nearest other centre."""
    model, labelled = _trip_model(spark, base_dir, k)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return cluster_profile(labelled, TRIP_CLUSTER_FEATURES, centers)


def kmeans_elbow(spark: SparkSession, base_dir: str, fraction: float = 0.01) -> DataFrame:
    """Cost over k = 2..19, fitted on one keyed sample and scored on a
    disjoint second one."""
    table = trip_cluster_table(spark, base_dir)
    fit_rows = sample_fraction(table, fraction, 1, TRIP_KEY)
    score_rows = sample_fraction(table, fraction, 2, TRIP_KEY).where(keyed_uniform(1, TRIP_KEY) >= fraction)
    return elbow_curve(fit_rows, score_rows, TRIP_CLUSTER_FEATURES)


def borough_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Trips with found zones clustered on hour, month, distance and
    one-hot pickup and drop-off boroughs."""
    trips = _trips(spark, base_dir).withColumn("pickup_month", F.month("pickup_time"))
    zoned = join_zones(trips, read_table(spark, base_dir, "taxi_zones"), "inner", fields=("Borough",))
    base = ["pickup_hour", "pickup_month", "trip_distance"]
    complete = drop_incomplete(zoned, base).withColumnsRenamed({"PUBorough": "pu_borough", "DOBorough": "do_borough"})
    stages = [
        StringIndexer(inputCols=["pu_borough", "do_borough"], outputCols=["_pu_idx", "_do_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_pu_idx", "_do_idx"], outputCols=["_pu_vec", "_do_vec"], dropLast=False),
        VectorAssembler(inputCols=[*base, "_pu_vec", "_do_vec"], outputCol="features"),
    ]
    prepared = feature_pipeline(complete, stages).transform(complete)
    _, labelled = kmeans_assign(prepared, k)
    return labelled.select(
        "tpep_pickup_datetime",
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("pickup_month").cast("int").alias("pickup_month"),
        "trip_distance",
        "pu_borough",
        "do_borough",
        "cluster",
    )


def price_cluster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quotes complete in open, volume and dividend, as features."""
    cur = current_quotes(read_table(spark, base_dir, "quotes"))
    return assemble_features(cur, PRICE_CLUSTER_FEATURES, keep=["ticker", "timestamp", "volume"])


def price_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Trading days in k = 4 clusters with the squared distance to their centre."""
    model, labelled = kmeans_assign(price_cluster_table(spark, base_dir), k)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return labelled.select(
        "ticker",
        "timestamp",
        "open",
        "volume",
        "dividend_amount",
        "cluster",
        assigned_distance(PRICE_CLUSTER_FEATURES, centers).alias("dist_sq"),
    )


def kmeans_assign_prices(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Per price cluster: size, cost and centre."""
    model, labelled = kmeans_assign(price_cluster_table(spark, base_dir), k)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    per = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(assigned_distance(PRICE_CLUSTER_FEATURES, centers)).alias("cost"),
    )
    coords = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centers)], "cluster int, open double, volume double, dividend_amount double"
    )
    return per.join(F.broadcast(coords), "cluster").select("cluster", "size", "cost", "open", "volume", "dividend_amount")


# ---------------------------------------------------------------- gains by calendar

def calendar_gain_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stock gains over 14 rows, predicted from the calendar alone.

    The latest three tenths of all days are test days. A tree learns from
    changes that ended before the first of them, so no price of a test day, nor
    one that leads into it, is known to the model. It reads only where a day
    lies in its month and year: later years are new to it. The accuracy is
    logged beside the share of the more common outcome
    (:func:`calendar_gain_accuracy`).
    """
    predicted = predict_gains(price_changes(spark, base_dir))
    for row in gain_accuracy(predicted).collect():
        logger.warning("%d changes: accuracy %.4f, share of the more common outcome %.4f", *row)
    return predicted


def calendar_gain_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the calendar's predictions beside the common outcome's share."""
    return gain_accuracy(predict_gains(price_changes(spark, base_dir)))


def price_changes(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Quotes that gained or lost over ``n`` rows, with the day the change ended."""
    cur = current_quotes(read_table(spark, base_dir, "quotes")).where("open IS NOT NULL")
    changed = series_lag(series_change(cur, "ticker", "timestamp", "open", n), "ticker", "timestamp", "timestamp", n, name="ended")
    changed = changed.where(F.col("change").isNotNull() & ~F.isnan("change") & (F.col("change") != 0))
    parts = {name: part for name, part in date_parts("timestamp").items() if name in CALENDAR_FEATURES}
    return changed.select("ticker", "timestamp", "ended", (F.col("change") > 0).alias("gained"), *[c.alias(name) for name, c in parts.items()])


def predict_gains(changes: DataFrame, test_tenths: int = 3) -> DataFrame:
    """Predictions for the latest ``test_tenths`` tenths of the days in ``changes``.

    The tree is fitted on one weighted row per day and outcome, since all
    changes of a day look alike to it.
    """
    days = [r[0] for r in changes.select("timestamp").distinct().orderBy("timestamp").collect()]
    n_test = len(days) * test_tenths // 10
    first = days[len(days) - n_test] if n_test else dt.date.max
    known = changes.where(F.col("ended") < first).groupBy("gained", *CALENDAR_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = VectorAssembler(inputCols=CALENDAR_FEATURES, outputCol="features").transform(known.withColumn("label", F.col("gained").cast("double")))
    test = changes.where(F.col("timestamp") >= first)
    outcomes = [r[0] for r in rows.select("gained").distinct().collect()]
    if len(outcomes) < 2:
        return test.select("ticker", "timestamp", "gained", F.lit(outcomes == [True]).alias("predicted_gain"))
    tree = DecisionTreeClassifier(maxDepth=5, minWeightFractionPerNode=0.02, weightCol="weight").fit(rows)
    scored = tree.transform(VectorAssembler(inputCols=CALENDAR_FEATURES, outputCol="features").transform(test))
    return scored.select("ticker", "timestamp", "gained", (F.col("prediction") == 1).alias("predicted_gain"))


def gain_accuracy(predicted: DataFrame) -> DataFrame:
    """``n``, ``accuracy`` and ``common_share``; no row without predictions."""
    gains = F.avg(F.col("gained").cast("double"))
    right = F.avg((F.col("gained") == F.col("predicted_gain")).cast("double"))
    return predicted.agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy"), F.greatest(gains, 1 - gains).alias("common_share")).where("n > 0")


# ---------------------------------------------------------------- stage chains

def feature_stage_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """A chain of stages (assembler, then standard scaler) fitted once on
    the train split and applied unchanged to train and to new test rows."""
    trips = drop_incomplete(_trips(spark, base_dir), [*FARE_FEATURES, FARE_LABEL])
    tagged = random_split(trips, [0.9, 0.1], SPLIT_SEED, TRIP_KEY, names=["train", "test"])
    stages = [
        VectorAssembler(inputCols=FARE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
    ]
    model = feature_pipeline(tagged.where(F.col("split") == "train"), stages)
    applied = model.transform(tagged)
    return features_as_array(applied, "scaled").select(
        F.when(F.col("split") == "train", "fit_rows").otherwise("new_rows").alias("applied_to"),
        "source_file",
        "tpep_pickup_datetime",
        *FARE_FEATURES,
        "scaled",
    )



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the jobs return.

INDEX_RATE_LABELS_SQL = r"""
    WITH c AS (SELECT RateCodeID FROM taxi_trips
               WHERE RateCodeID IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
                 AND passenger_count IS NOT NULL
                 AND regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
    SELECT RateCodeID, count(*) AS n,
           CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(RateCodeID AS VARCHAR)) - 1 AS INTEGER) AS label_index
    FROM c GROUP BY RateCodeID"""

ASSEMBLE_TRIP_FEATURES_SQL = r"""
    SELECT total_amount AS label,
           [trip_distance, CAST(hour(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS DOUBLE),
            CAST(passenger_count AS DOUBLE), tip_amount] AS features
    FROM taxi_trips
    WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND passenger_count IS NOT NULL
      AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AND total_amount IS NOT NULL AND NOT isnan(total_amount)"""
