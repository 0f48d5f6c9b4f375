"""Student activity clustering and inactivity prediction, with distributed training in Spark ML."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero, map_value
from rollbook.functions.times import DAY, elapsed, timestamp_literal
from rollbook.plans.activity import event_counts
from rollbook.reports.common import read_events, read_students, filter_to_students
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.warehouse import Warehouse

_USAGE = ("connection_count", "ddl_count", "active_days")
_CLUSTERING_SEEDS = (1, 2, 3)

# Number of historical cutoffs, one week apart, used to train the inactivity model.
_TRAINING_CUTOFFS = 3
_LOOKBACK_DAYS = (7, 14, 28)


def cluster_student_activity(
    spark: SparkSession, data_dir: str, *, profiles: int = 4
) -> DataFrame:
    """Cluster students into usage profiles, numbered from least to most active.

    K-means runs on log-transformed counts of connections, DDL statements and active UTC days, so
    that a few heavy users do not dominate the clusters. The lowest-cost model from several random
    initializations is used.
    """
    warehouse = Warehouse(spark, data_dir)
    active_days = F.count_distinct(F.col("at_utc").cast("date")).alias("active_days")
    usage = (
        read_events(warehouse).groupBy("user_name").agg(*event_counts(), active_days)
    )
    students = read_students(warehouse).join(usage, "user_name", "left")
    students = materialize(
        students.select("user_name", *(coalesce_zero(c).alias(c) for c in _USAGE))
    )
    features = _log_vector(*map(F.col, _USAGE))
    # Many students have identical features, so fit on distinct points weighted by their count.
    points, metrics = materialize_with_metrics(
        students.groupBy(*_USAGE).count(), points=F.count("*")
    )
    if metrics["points"] < 2:
        return students.withColumn("cluster_id", F.lit(0))
    num_clusters = min(profiles, metrics["points"])
    kmeans = KMeans(
        k=num_clusters, initMode="random", weightCol="count", maxIter=100, tol=1e-3
    )
    points = points.withColumn("features", features)
    fit_tasks = (
        partial(kmeans.copy().setSeed(seed).fit, points) for seed in _CLUSTERING_SEEDS
    )
    model = min(
        run_concurrently(spark, fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    cluster_id = map_value(
        "prediction", {index: rank for rank, index in enumerate(clusters_by_activity)}
    )
    predictions = model.transform(students.withColumn("features", features))
    return predictions.select(*students.columns, cluster_id.alias("cluster_id"))


def predict_inactive_students(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_utc: datetime | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each previously connected student's risk of not connecting within ``horizon_days``.

    A logistic regression is trained on earlier cutoffs whose label windows all precede
    ``cutoff_utc`` (default: now). ``was_inactive`` is the observed outcome after the cutoff, based
    on the available data; it is not used to compute ``risk``.
    """
    warehouse = Warehouse(spark, data_dir)
    cutoff_utc = cutoff_utc or datetime.now(UTC)
    relative_day = elapsed(timestamp_literal(cutoff_utc), "at_utc", DAY).alias("day")
    horizon_end = timestamp_literal(cutoff_utc + timedelta(days=horizon_days))
    events = read_events(warehouse).filter(F.col("at_utc") < horizon_end)
    daily_counts = events.groupBy("user_name", relative_day).agg(*event_counts())
    cutoff_offsets = [
        0,
        *(horizon_days + 7 * week for week in range(_TRAINING_CUTOFFS)),
    ]
    is_training = F.col("shift") > 0
    was_inactive = F.col("was_inactive")
    examples, class_counts = materialize_with_metrics(
        filter_to_students(
            warehouse,
            _build_labeled_features(daily_counts, cutoff_offsets, horizon_days),
        ),
        inactive=F.count_if(is_training & was_inactive),
        active=F.count_if(is_training & ~was_inactive),
    )
    scoring_df = examples.filter(~is_training)
    if not (class_counts["inactive"] and class_counts["active"]):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (class_counts["inactive"] + 1) / (
            class_counts["inactive"] + class_counts["active"] + 2
        )
        return scoring_df.select(
            "user_name", F.lit(base_rate).alias("risk"), was_inactive
        )
    training_df = examples.filter(is_training).withColumn(
        "label", was_inactive.cast("double")
    )
    # With so few features, Newton's method converges to the unique optimum in a few iterations.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(
        training_df
    )
    features = vector_to_array("features")
    weighted_features = (
        features[i] * weight for i, weight in enumerate(model.coefficients.tolist())
    )
    risk = 1 / (1 + F.exp(-sum(weighted_features, model.intercept)))
    return scoring_df.select("user_name", risk.alias("risk"), was_inactive)


def _build_labeled_features(
    daily_counts: DataFrame, cutoff_offsets: list[int], horizon_days: int
) -> DataFrame:
    """Build each user's features and label with the cutoff moved back by each offset, in days."""
    relative_day = F.col("day") + F.col("shift")
    has_connection = F.col("connection_count") > 0
    is_before_cutoff = relative_day < 0
    days_since_connection = F.when(has_connection & is_before_cutoff, -relative_day)
    days_connected = F.count(days_since_connection)
    features = _log_vector(
        F.min(days_since_connection),
        days_connected,
        F.try_divide(days_connected, F.max(days_since_connection)),
        coalesce_zero(F.sum(F.when(is_before_cutoff, F.col("ddl_count")))),
        coalesce_zero(F.sum(F.when(is_before_cutoff, F.col("connection_count")))),
        *(F.count_if(days_since_connection <= lookback) for lookback in _LOOKBACK_DAYS),
    )
    connected_in_horizon = F.bool_or(
        has_connection & relative_day.between(0, horizon_days - 1)
    )
    return (
        daily_counts.withColumn("shift", F.explode(F.lit(cutoff_offsets)))
        .groupBy("user_name", "shift")
        .agg(
            F.when(days_connected > 0, features).alias("features"),
            (~connected_in_horizon).alias("was_inactive"),
        )
        .filter(F.col("features").isNotNull())
    )


def _log_vector(*feature_cols: Column) -> Column:
    return array_to_vector(F.array(*map(F.log1p, feature_cols)))
