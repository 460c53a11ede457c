"""How well the platform does its work: named causes against post-mortems, remedies
against what they achieved, and measured figures against published targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import latest_per_key
from opsight.operators.quantiles import exact_percentiles

HOUR_US = 3_600_000_000
ANY_SYMPTOM = "any"


def _hours(start: str, end: str) -> Column:
    """The hours that an interval touches, for an equality join of overlapping intervals."""
    return F.explode(F.sequence(*[F.floor(F.unix_micros(F.col(c)) / F.lit(HOUR_US)) for c in (start, end)]))


def cause_accuracy(reviews: DataFrame, incidents: DataFrame, causes: DataFrame, changes_found: DataFrame) -> DataFrame:
    """Each concluded post-mortem beside the first incident detected during its impact.

    Of a review's revisions the largest counts, if it names a cause. ``causes`` are
    the ranked candidates of the incidents and ``changes_found`` the recent change of
    each. Without an incident, all it would tell is null.
    """
    last = latest_per_key(reviews, ["review_id"], [F.desc("revision")]).filter(F.col("cause_service").isNotNull())
    last = last.select("review_id", "service", "cause_service", "change_id", "impact_start", "impact_end")
    found = incidents.select("service", "incident_id", "started_at", "ended_at", _hours("started_at", "ended_at").alias("_hour"))
    meets = (F.col("started_at") <= F.col("impact_end")) & (F.col("ended_at") >= F.col("impact_start"))
    first = (
        last.select("review_id", "service", "impact_start", "impact_end", _hours("impact_start", "impact_end").alias("_hour"))
        .join(found, ["service", "_hour"])
        .filter(meets)
        .groupBy("review_id")
        .agg(F.min_by("incident_id", F.struct("started_at", "incident_id")).alias("incident_id"))
    )
    named = causes.filter("rank = 1").select(
        "incident_id", F.col("service").alias("named_service"), F.col("score").alias("confidence"), "cause_incident_id"
    )
    true = causes.select("incident_id", F.col("service").alias("cause_service"), F.col("rank").alias("true_rank"))
    change = changes_found.select(F.col("incident_id").alias("cause_incident_id"), F.col("change_id").alias("_found"))
    j = last.join(first, "review_id", "left").join(named, "incident_id", "left")
    j = j.join(true, ["incident_id", "cause_service"], "left").join(change, "cause_incident_id", "left")
    blamed = F.col("incident_id").isNotNull() & F.col("change_id").isNotNull()
    return j.select(
        "review_id", "service", "cause_service", "incident_id", "named_service", "confidence", "true_rank",
        (F.col("named_service") == F.col("cause_service")).alias("correct"),
        F.when(blamed, F.coalesce(F.col("_found") == F.col("change_id"), F.lit(False))).alias("change_correct"),
    )


def remedy_rates(outcomes: DataFrame, past: DataFrame) -> DataFrame:
    """How often, and how fast, each action cured incidents with each symptom.

    An outcome counts once under every symptom of its incident and once under
    ``any``. Actions are ranked within a symptom by success rate, then by tries.
    """
    o = outcomes.dropDuplicates(["outcome_id"]).filter(F.col("outcome").isNotNull())
    symptoms = past.select("incident_id", F.array_compact("symptoms").alias("_symptoms"))
    own = F.array_union(F.array(F.lit(ANY_SYMPTOM)), F.coalesce("_symptoms", F.array().cast("array<string>")))
    cured = F.col("outcome") == "recovered"
    minutes = (F.unix_micros("settled_at") - F.unix_micros("applied_at")) / F.lit(60_000_000.0)
    each = o.join(symptoms, "incident_id", "left").select(
        F.explode(own).alias("symptom"), "action", cured.alias("_cured"), F.when(cured, minutes).alias("_minutes")
    )
    keys = ["symptom", "action"]
    rates = each.groupBy(*keys).agg(F.count("*").alias("tried"), F.count_if("_cured").alias("recovered"))
    rates = rates.withColumn("success_rate", F.col("recovered") / F.col("tried"))
    median = exact_percentiles(each, keys, "_minutes", [0.5]).withColumnRenamed("p_0", "median_minutes")
    place = Window.partitionBy("symptom").orderBy(F.desc("success_rate"), F.desc("tried"), "action")
    return rates.join(median, keys, "left").select(
        *keys, "tried", "recovered", "success_rate", "median_minutes", F.row_number().over(place).cast("int").alias("rank")
    )


# Published targets: the figure, how it compares with its goal, and the goal.
TARGETS = {
    "detection_rate": (">", 0.95),
    "false_positive_rate": ("<", 0.05),
    "root_cause_accuracy": (">", 0.85),
    "useful_remedies": (">", 0.90),
    "minutes_to_detect": ("<", 2.0),
    "minutes_to_resolve": ("<", 15.0),
    "alert_reduction": (">=", 0.70),
}


def scorecard(figures: list[DataFrame]) -> DataFrame:
    """``(target, goal, measured, met)`` from one-row frames whose columns are named
    after :data:`TARGETS`; a null figure is neither met nor missed."""
    out = None
    for row in figures:
        each = [F.struct(F.lit(c).alias("target"), F.lit(TARGETS[c][1]).alias("goal"), F.col(c).cast("double").alias("measured")) for c in row.columns]
        part = row.select(F.inline(F.array(*each)))
        out = part if out is None else out.unionByName(part)
    met = {">": F.col("measured") > F.col("goal"), "<": F.col("measured") < F.col("goal"), ">=": F.col("measured") >= F.col("goal")}
    by_sign = [F.when(F.col("target").isin([t for t, (s, _) in TARGETS.items() if s == sign]), holds) for sign, holds in met.items()]
    return out.withColumn("met", F.coalesce(*by_sign))
