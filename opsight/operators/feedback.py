"""Feedback and learning: labelled incidents, stable splits, quality rates,
response times, threshold and vote-weight tuning, detector scoring, model
comparison and a false-positive classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.common import hash_unit
from opsight.functions.time import utc_hour_of_day, utc_week_start
from opsight.operators.joins import interval_join

FEATURES = ["avg_cpu", "max_cpu", "avg_latency", "max_latency", "sum_errors", "avg_rate"]


def training_set(past: DataFrame, latest_fb: DataFrame, points: DataFrame, window_minutes: float = 30.0) -> DataFrame:
    """Past incidents labelled by their latest answered review, with metric
    features of the service in the ``window_minutes`` before opening."""
    lab = past.select("incident_id", "service", "opened_at").join(
        latest_fb.select("incident_id", "is_false_positive"), "incident_id"
    )
    pts = points.select(F.col("service").alias("_psvc"), "ts", "metric_name", "value")
    j = interval_join(
        pts,
        lab,
        "ts",
        F.col("opened_at") - F.expr(f"INTERVAL {int(window_minutes * 60)} SECONDS"),
        F.col("opened_at"),
        keys=[("_psvc", "service")],
        bucket_minutes=window_minutes,
        how="left",
    )

    def m(name):
        return F.when(F.col("metric_name") == name, F.col("value"))

    return j.groupBy("incident_id", "service", "opened_at", "is_false_positive").agg(
        F.avg(m("cpu_usage")).alias("avg_cpu"),
        F.max(m("cpu_usage")).alias("max_cpu"),
        F.avg(m("latency_p95")).alias("avg_latency"),
        F.max(m("latency_p95")).alias("max_latency"),
        F.sum(m("error_count")).alias("sum_errors"),
        F.avg(m("request_rate")).alias("avg_rate"),
    )


def split_dataset(df: DataFrame, key: str = "incident_id", fractions=(0.70, 0.15, 0.15)) -> DataFrame:
    """Train, validation or test by an MD5 draw on the key: stable under re-runs
    and growth, since a row's split depends only on its own key."""
    u = hash_unit(F.col(key))
    a = fractions[0]
    b = fractions[0] + fractions[1]
    return df.withColumn("split", F.when(u < a, "train").when(u < b, "validation").otherwise("test"))


def _share(cond, base):
    n = F.count_if(base)
    return F.when(n > 0, F.count_if(cond & base) / n)


def detection_quality(past: DataFrame, latest_fb: DataFrame) -> DataFrame:
    """Weekly (Monday, by opened_at) false-positive share, root-cause accuracy,
    remedy usefulness and the service with most false positives."""
    j = past.select("incident_id", "service", "opened_at").join(latest_fb, "incident_id").withColumn(
        "week", utc_week_start("opened_at")
    )
    rates = j.groupBy("week").agg(
        F.count("*").alias("reviewed"),
        _share(F.col("is_false_positive"), F.col("is_false_positive").isNotNull()).alias("fp_rate"),
        _share(F.col("root_cause_correct"), F.col("root_cause_correct").isNotNull()).alias("rc_accuracy"),
        _share(F.col("remediation_effective"), F.col("remediation_effective").isNotNull()).alias("remedy_rate"),
    )
    fps = j.filter(F.col("is_false_positive")).groupBy("week", "service").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("week").orderBy(F.col("_n").desc(), F.col("service"))
    top = fps.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("week", F.col("service").alias("top_fp_service"))
    return rates.join(top, "week", "left").select("week", "reviewed", "fp_rate", "rc_accuracy", "remedy_rate", "top_fp_service")


def response_times(past: DataFrame, states: DataFrame, by_week: bool = True) -> DataFrame:
    """Mean minutes to detect (start to open), acknowledge and resolve, per week or
    over all incidents at once."""
    j = past.select("incident_id", "started_at", "opened_at").join(
        states.select("incident_id", "acknowledged_at", "resolved_at"), "incident_id", "left"
    )

    def mins(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)

    return j.groupBy(*[utc_week_start("opened_at").alias("week")] * by_week).agg(
        F.count("*").alias("incidents"),
        F.avg(mins("opened_at", "started_at")).alias("mttd_min"),
        F.avg(mins("acknowledged_at", "opened_at")).alias("mtta_min"),
        F.avg(mins("resolved_at", "opened_at")).alias("mttr_min"),
    )


def tune_thresholds(labelled: DataFrame, spark: SparkSession, grid=(70.0, 75.0, 80.0, 85.0, 90.0, 95.0), max_fp: float = 0.05) -> DataFrame:
    """Per grid limit: incidents flagged by ``max_cpu > limit`` and the false
    positives among them; the chosen limit is the lowest within ``max_fp``,
    else the largest grid value."""
    g = spark.createDataFrame([(float(x),) for x in grid], "cpu_limit double")
    lab = labelled.filter(F.col("max_cpu").isNotNull())
    # Each incident is tested against the (small, fixed) grid in a projection.
    tested = lab.select(
        "is_false_positive", F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("cpu_limit"), "max_cpu"
    ).filter(F.col("max_cpu") > F.col("cpu_limit"))
    counts = tested.groupBy("cpu_limit").agg(
        F.count("*").alias("flagged"), F.count_if(F.col("is_false_positive")).alias("false_pos")
    )
    per = F.broadcast(g).join(counts, "cpu_limit", "left").select(
        "cpu_limit",
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce("false_pos", F.lit(0)).cast("bigint").alias("false_pos"),
    )
    per = per.withColumn("fp_share", F.when(F.col("flagged") > 0, F.col("false_pos") / F.col("flagged")))
    ok = (F.col("flagged") > 0) & (F.col("fp_share") <= max_fp)
    w = Window.orderBy(F.lit(1))
    best = F.min(F.when(ok, F.col("cpu_limit"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    chosen = F.col("cpu_limit") == F.coalesce(best, F.lit(float(max(grid))))
    return per.select("cpu_limit", "flagged", "false_pos", "fp_share", chosen.alias("chosen"))


def weight_grid(step_units: int = 20) -> list[tuple[int, int, int]]:
    """All (ml, stat, rule) weights in multiples of 1/step_units, each at least
    one step, summing to 1; kept as integer units so sums compare exactly."""
    return [(a, b, step_units - a - b) for a in range(1, step_units) for b in range(1, step_units - a)]


def _prf(tp, fp, fn):
    """Precision, recall and F1 = 2PR / (P + R); each null when undefined."""
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(tp > 0, 2 * tp / (2 * tp + fp + fn))
    return precision, recall, f1


def tune_weights(families: DataFrame, spark: SparkSession, min_methods: int = 2, min_score: float = 0.70, step_units: int = 20,
                 default=(0.40, 0.35, 0.25)) -> DataFrame:
    """F1 of the vote against labels for every weight triple of the grid.

    Points are first reduced to counts of the 8 family patterns by label, so the
    grid search touches at most 16 rows per weight triple.
    """
    pat = families.groupBy("ml", "stat", "rule", "label").agg(F.count("*").alias("_n"))
    # Each of the (at most 16) pattern rows is scored under every grid triple.
    triples = F.array(*[F.struct(F.lit(a).alias("u_ml"), F.lit(b).alias("u_stat"), F.lit(c).alias("u_rule")) for a, b, c in weight_grid(step_units)])
    j = pat.select("*", F.explode(triples).alias("_g")).select("*", "_g.*").drop("_g")
    fired_units = (
        F.when(F.col("ml"), F.col("u_ml")).otherwise(0)
        + F.when(F.col("stat"), F.col("u_stat")).otherwise(0)
        + F.when(F.col("rule"), F.col("u_rule")).otherwise(0)
    )
    n_fired = F.col("ml").cast("int") + F.col("stat").cast("int") + F.col("rule").cast("int")
    conf = (n_fired >= min_methods) | (fired_units > F.lit(int(round(min_score * step_units))))
    agg = j.groupBy("u_ml", "u_stat", "u_rule").agg(
        F.sum(F.when(conf & F.col("label"), F.col("_n")).otherwise(0)).cast("double").alias("tp"),
        F.sum(F.when(conf & ~F.col("label"), F.col("_n")).otherwise(0)).cast("double").alias("fp"),
        F.sum(F.when(~conf & F.col("label"), F.col("_n")).otherwise(0)).cast("double").alias("fn"),
    )
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    s = float(step_units)
    # Squared distance in whole grid steps, so equal distances compare equal.
    away = sum((F.col(u) - F.lit(round(d * step_units))) ** 2 for u, d in zip(("u_ml", "u_stat", "u_rule"), default))
    out = agg.select(
        F.round(away).cast("int").alias("_away"),
        F.round(F.col("u_ml") / s, 2).alias("w_ml"),
        F.round(F.col("u_stat") / s, 2).alias("w_stat"),
        F.round(F.col("u_rule") / s, 2).alias("w_rule"),
        p.alias("precision"),
        r.alias("recall"),
        f1.alias("f1"),
    )
    w = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("_away"), F.col("w_ml").desc(), F.col("w_stat").desc())
    return out.withColumn("chosen", F.row_number().over(w) == 1).drop("_away")


def detector_scores(flags: DataFrame, detectors: list[str]) -> DataFrame:
    """Confusion counts, TPR and FPR per detector and metric against ``label``.

    ``flags`` holds one row per point with ``metric_name``, ``label`` and a
    boolean column per detector.
    """
    stacked = flags.select(
        "metric_name",
        "label",
        F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), F.coalesce(F.col(d), F.lit(False)).alias("f")) for d in detectors])).alias("_d"),
    )
    g = stacked.groupBy(F.col("_d.detector").alias("detector"), "metric_name").agg(
        F.count_if(F.col("_d.f") & F.col("label")).alias("tp"),
        F.count_if(F.col("_d.f") & ~F.col("label")).alias("fp"),
        F.count_if(~F.col("_d.f") & F.col("label")).alias("fn"),
        F.count_if(~F.col("_d.f") & ~F.col("label")).alias("tn"),
    )
    return g.select(
        "detector",
        "metric_name",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("tpr"),
        F.when(F.col("fp") + F.col("tn") > 0, F.col("fp") / (F.col("fp") + F.col("tn"))).alias("fpr"),
    )


def compare_models(flags: DataFrame, current: str, candidate: str, share: float = 0.10) -> DataFrame:
    """Precision, recall and F1 of two detectors on a stable MD5 sample of points,
    with a promote or rollback recommendation."""
    s = flags.filter(hash_unit(F.col("point_id").cast("string")) < F.lit(share))
    counts = []
    for version, col in (("current", current), ("candidate", candidate)):
        f = F.coalesce(F.col(col), F.lit(False))
        hits = [(f & F.col("label"), "tp"), (f & ~F.col("label"), "fp"), (~f & F.col("label"), "fn")]
        counts.append(F.struct(F.lit(version).alias("version"), F.count("*").alias("sample_points"), *[F.count_if(c).cast("double").alias(n) for c, n in hits]))
    rows = s.agg(F.array(*counts).alias("_v")).select(F.inline("_v"))
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    out = rows.select("version", "sample_points", p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    w = Window.partitionBy(F.lit(1))
    cand = F.max(F.when(F.col("version") == "candidate", F.coalesce("f1", F.lit(0.0)))).over(w)
    cur = F.max(F.when(F.col("version") == "current", F.coalesce("f1", F.lit(0.0)))).over(w)
    return out.withColumn("recommendation", F.when(cand >= cur, "promote").otherwise("rollback"))


def fp_classifier(labelled: DataFrame, past: DataFrame, seed: int = 7, folds: int = 3):
    """Logistic regression (L2 penalty chosen by cross-validation on train rows)
    predicting false positives; returns (scored validation and test rows, model).

    Each label is dealt evenly to the folds. With fewer train rows than folds no
    model can be fitted: the model is None and every probability null.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    df = labelled.join(past.select("incident_id", "source", F.coalesce("severity", F.lit("none")).alias("severity")), "incident_id")
    has = F.greatest(*[F.col(c).isNotNull() for c in FEATURES]).cast("double")
    df = df.select(
        "incident_id",
        "split",
        "is_false_positive",
        F.col("is_false_positive").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in FEATURES],
        has.alias("has_metrics"),
        utc_hour_of_day("opened_at").cast("double").alias("hour"),
        F.coalesce("source", F.lit("none")).alias("source"),
        "severity",
    )
    idx = StringIndexer(inputCols=["source", "severity"], outputCols=["_src_i", "_sev_i"], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["_src_i", "_sev_i"], outputCols=["_src_v", "_sev_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=FEATURES + ["has_metrics", "hour", "_src_v", "_sev_v"], outputCol="features")
    lr = LogisticRegression(elasticNetParam=0.0, maxIter=100, standardization=True)
    pipe = Pipeline(stages=[idx, ohe, vec, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0]).build()
    cv = CrossValidator(
        estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(), numFolds=folds, seed=seed, parallelism=1, foldCol="_fold"
    )
    # The labelled rows are few; keep them in memory so the cross-validation
    # folds do not recompute the feature joins for every fit.
    df = df.persist()
    place = F.row_number().over(Window.partitionBy("label").orderBy(hash_unit(F.lit(seed), F.col("incident_id")), "incident_id"))
    # The two labels are dealt in opposite order, so few rows still reach every fold.
    turn = F.when(F.col("label") == 1, 1 - place).otherwise(place)
    train = df.filter(F.col("split") == "train").withColumn("_fold", F.pmod(turn, F.lit(folds)).cast("int"))
    held = df.filter(F.col("split").isin("validation", "test"))
    if train.count() < folds:
        return held.select("incident_id", "split", F.lit(None).cast("double").alias("probability"), "is_false_positive"), None
    model = cv.fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(held).select(
        "incident_id", "split", vector_to_array("probability")[1].alias("probability"), "is_false_positive"
    )
    return scored, model
