"""Jobs that measure the platform against post-mortems, remedies and its targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import alerting, decision, feedback, rca, targets, topology
from opsight.plans import base, learning
from opsight.sources.tables import read


def _accuracy(spark: SparkSession, root: str, incidents: DataFrame) -> DataFrame:
    reach = topology.reachability(topology.topology_edges(read(spark, root, "service_catalog")), 2)
    changes = rca.recent_changes(incidents, read(spark, root, "change_events"), 60.0)
    return targets.cause_accuracy(read(spark, root, "fault_reviews"), incidents, rca.rank_causes(incidents, reach, changes), changes)


def root_cause_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """The cause named for each reviewed fault against the one its post-mortem found."""
    return _accuracy(spark, root, base.incidents(spark, root))


def remedy_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and speed of each remedy by symptom, best first."""
    return targets.remedy_rates(read(spark, root, "remedy_outcomes"), read(spark, root, "past_incidents"))


def target_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Detection, root-cause, response and alert-noise figures against their targets."""
    past = read(spark, root, "past_incidents")
    incidents = base.incidents(spark, root)
    hit, label = F.col("confirmed"), F.col("label")
    votes = learning.labelled_votes(spark, root).agg(
        F.try_divide(F.count_if(hit & label), F.count_if(label)).alias("detection_rate"),
        F.try_divide(F.count_if(hit & ~label), F.count_if(~label)).alias("false_positive_rate"),
        F.count_if(hit).alias("confirmed"),
    )
    # Two single rows, joined on a constant.
    kept = alerting.suppress_alerts(incidents, 30.0).agg(F.count_if("kept").alias("kept"))
    noise = votes.withColumn("one", F.lit(1)).join(kept.withColumn("one", F.lit(1)), "one").select(
        "detection_rate", "false_positive_rate", (1 - F.try_divide("kept", "confirmed")).alias("alert_reduction")
    )
    named = _accuracy(spark, root, incidents).agg(F.avg(F.col("correct").cast("double")).alias("root_cause_accuracy"))
    reviews = decision.latest_feedback(read(spark, root, "incident_feedback")).join(past.select("incident_id"), "incident_id")
    remedies = reviews.agg(F.avg(F.col("remediation_effective").cast("double")).alias("useful_remedies"))
    states = alerting.alert_state(past, read(spark, root, "incident_actions"))
    times = feedback.response_times(past, states, by_week=False).select(
        F.col("mttd_min").alias("minutes_to_detect"), F.col("mttr_min").alias("minutes_to_resolve")
    )
    return targets.scorecard([noise, named, remedies, times])
