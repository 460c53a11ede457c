"""Jobs that write their results leave the same tables when they run again."""

from __future__ import annotations

import pytest

from opsight.plans import outputs
from opsight.sources.tables import read

JOBS = {
    "alerts": (outputs.dispatch_alerts, 2),
    "rules": (outputs.record_rule_firings, 2),
    "knowledge": (outputs.update_knowledge_base, 3),
    "resolved": (outputs.add_resolved_incidents, 1),
    "messages": (outputs.file_messages, 2),
}


@pytest.mark.parametrize("name", JOBS)
def test_second_run_changes_nothing(spark, lake, tmp_path, name):
    job, tables = JOBS[name]
    paths = [f"{tmp_path}/{n}" for n in range(tables)]
    found = []
    for _ in range(2):
        job(spark, lake, *paths)
        kind = "json" if name in ("rules", "messages") else "parquet"
        found.append([sorted(map(str, spark.read.format(kind).load(p).collect())) for p in paths])
    assert found[0] == found[1] and all(found[0])


def test_settings_keep_the_value_before(spark, small_lake, tmp_path):
    for version in (1, 2, 2):
        outputs.publish_cpu_limit(spark, small_lake, f"{tmp_path}/settings", version)
    one, two = spark.read.parquet(f"{tmp_path}/settings").orderBy("version").collect()
    assert one.previous_value is None and two.previous_value == one.cpu_limit


def test_model_is_saved_with_its_scores(spark, lake, tmp_path):
    scored = outputs.train_false_positive_model(spark, lake, f"{tmp_path}/models", 3)
    assert scored.filter("probability between 0 and 1").count() == scored.count() > 0
    assert spark.read.json(f"{tmp_path}/models/version=3/scores").count() == 3
