"""Feedback and learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import alerting, decision, detection, feedback
from opsight.plans import base
from opsight.sources.tables import read
from opsight.operators.curation import labelled_points


def labelled_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Past incidents with their latest answered review and metric features."""
    fb = decision.latest_feedback(read(spark, root, "incident_feedback"), require="is_false_positive")
    return feedback.training_set(read(spark, root, "past_incidents"), fb, base.points(spark, root))


def feedback_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Past incidents labelled by latest answered review, with metric features."""
    return labelled_incidents(spark, root).select("incident_id", "service", "opened_at", "is_false_positive", *feedback.FEATURES)


def dataset_split(spark: SparkSession, root: str) -> DataFrame:
    """Stable train, validation and test split of labelled incidents."""
    return feedback.split_dataset(labelled_incidents(spark, root)).select("incident_id", "split")


def detection_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weekly false-positive share, root-cause accuracy and remedy usefulness."""
    fb = decision.latest_feedback(read(spark, root, "incident_feedback"))
    return feedback.detection_quality(read(spark, root, "past_incidents"), fb)


def response_time_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean times to detect, acknowledge and resolve."""
    past = read(spark, root, "past_incidents")
    states = alerting.alert_state(past, read(spark, root, "incident_actions"))
    return feedback.response_times(past, states)


def threshold_tuning(spark: SparkSession, root: str) -> DataFrame:
    """The lowest CPU limit of the grid whose false-positive share stays within 5%."""
    return feedback.tune_thresholds(labelled_incidents(spark, root), spark)


def labelled_votes(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """Canonical points with their label, every trailing detector's flag and the vote."""
    cat = read(spark, root, "service_catalog")
    points = labelled_points(read(spark, root, "metric_points"), cat) if points is None else points
    return decision.vote(detection.detector_frame(points, cat), keep_all=True)


def _flags(spark, root):
    """One row per canonical point: label and every detector's flag."""
    pts = labelled_points(read(spark, root, "metric_points"), read(spark, root, "service_catalog"))
    iq = detection.iqr(pts).select("point_id", F.lit(True).alias("iqr_outliers"))
    return labelled_votes(spark, root, pts).join(iq, "point_id", "left").select(
        "point_id",
        "metric_name",
        F.col("label"),
        F.col("f_zscore").alias("zscore_outliers"),
        F.col("f_ewma").alias("ewma_deviation"),
        F.coalesce("iqr_outliers", F.lit(False)).alias("iqr_outliers"),
        F.col("f_spike").alias("trailing_mean_spikes"),
        F.col("f_jump").alias("rate_of_change_jumps"),
        F.col("f_threshold").alias("threshold_breaches"),
        F.col("confirmed").alias("vote"),
    )


DETECTORS = [
    "zscore_outliers",
    "ewma_deviation",
    "iqr_outliers",
    "trailing_mean_spikes",
    "rate_of_change_jumps",
    "threshold_breaches",
    "vote",
]


def detector_label_scores(spark: SparkSession, root: str) -> DataFrame:
    """True- and false-positive rates of each detector per metric against labels."""
    return feedback.detector_scores(_flags(spark, root), DETECTORS)


def vote_weight_tuning(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the vote for every weight triple; the best one chosen."""
    fired = [(F.col("score_components")[family] > 0).alias(family) for family in ("ml", "stat", "rule")]
    return feedback.tune_weights(labelled_votes(spark, root).select(*fired, "label"), spark)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Current (z-score) against candidate (vote) on a stable 10% sample."""
    return feedback.compare_models(labelled_votes(spark, root), "f_zscore", "confirmed", 0.10)


def false_positive_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out incidents scored by a cross-validated logistic regression."""
    lab = feedback.split_dataset(labelled_incidents(spark, root))
    scored, _ = feedback.fp_classifier(lab, read(spark, root, "past_incidents"))
    return scored


def feedback_learning_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Versioned settings proposed by one weekly cycle: the tuned CPU limit and
    vote weights, with the quality figures they were chosen on."""
    thr = threshold_tuning(spark, root).filter("chosen").select(
        F.lit("cpu_limit").alias("setting"),
        F.to_json(F.struct("cpu_limit")).alias("value"),
        F.to_json(F.struct("flagged", "false_pos", "fp_share")).alias("evidence"),
    )
    wts = vote_weight_tuning(spark, root).filter("chosen").select(
        F.lit("vote_weights").alias("setting"),
        F.to_json(F.struct(F.col("w_ml").alias("ml"), F.col("w_stat").alias("stat"), F.col("w_rule").alias("rule"))).alias("value"),
        F.to_json(F.struct("precision", "recall", "f1")).alias("evidence"),
    )
    q = detection_quality_rates(spark, root)
    quality = q.agg(
        F.to_json(F.struct(F.avg("fp_rate").alias("fp_rate"), F.avg("rc_accuracy").alias("rc_accuracy"), F.sum("reviewed").alias("reviewed"))).alias("evidence")
    ).select(F.lit("quality").alias("setting"), F.lit(None).cast("string").alias("value"), "evidence")
    return thr.unionByName(wts).unionByName(quality)


def run_feedback_learning_cycle(spark: SparkSession, root: str, settings_root: str, version: str) -> DataFrame:
    """Append the cycle's settings as a new version, keeping earlier versions."""
    out = feedback_learning_cycle(spark, root).withColumn("version", F.lit(version)).withColumn(
        "computed_at", F.current_timestamp()
    )
    out.write.mode("append").partitionBy("version").parquet(settings_root)
    return out
