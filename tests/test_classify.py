"""The classifier runs once per unlabelled merchant and failures become errors."""

from __future__ import annotations

import os
import subprocess
import sys

from tallyspark.operators import classify, labels, statements
from tests.builders import HEADER, answers, categories, files, lines, merchant_labels, overrides


def fake_classifier(merchant, description, instructions):
    """A made-up stand-in for a hosted model: fixed replies by merchant."""
    assert "dining" in instructions and "'no category'" in instructions
    if merchant.startswith("noodle"):
        return " Dining "
    if merchant.startswith("tow"):
        return "car"
    raise TimeoutError("no reply")


def test_classifier_answers_feed_back_into_labels(spark):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [(
        "a.csv", i, "2024-05-01", "1", name, "x", "1.00", None)
        for i, name in enumerate(["NOODLE BAR 1", "NOODLE BAR 2", "TOW CO", "SILENT 9", "KNOWN"], start=2)])
    clean = statements.clean_statements(f, r)
    m = merchant_labels(spark, [(1, "known", "home")])
    cats = categories(spark)
    reqs = labels.classifier_requests(clean, m, overrides(spark, []), cats)
    got = {x.business_or_person: (x.answer, x.error is not None)
           for x in classify.classify_merchants(reqs, cats, fake_classifier).collect()}
    assert got == {"noodle bar ": (" Dining ", False), "tow co": ("car", False),
                   "silent ": (None, True)}
    raw = classify.classify_merchants(reqs, cats, fake_classifier).toPandas()
    raw.insert(0, "answer_id", range(1, len(raw) + 1))
    ans = spark.createDataFrame(raw[["answer_id", "business_or_person", "description",
                                     "answered_at", "answer", "error"]], answers(spark, []).schema)
    queue = {x.business_or_person: x.reason for x in
             labels.merchant_categorization(clean, m, ans, overrides(spark, []), cats).collect()
             if x.source == "pending"}
    assert queue == {"tow co": "invalid", "silent ": "failed"}


def test_a_repeated_task_asks_nobody_twice(workdir):
    """Each merchant is called once although the task that asks fails halfway and starts again."""
    code = f"""
import os
from tallyspark.session import build_session
from tallyspark.plans import pipelines
from tests.builders import categories
spark = build_session("local[2,3]", extra_conf={{"spark.ui.enabled": "false"}})
requests = spark.createDataFrame([(f"shop {{k}}", "x") for k in range(9)], "business_or_person string, description string").coalesce(1)
def ask(merchant, description, instructions):
    from pyspark import TaskContext
    if merchant == "shop 5" and TaskContext.get().attemptNumber() == 0:
        os._exit(1)
    with open({os.path.join(workdir, "calls")!r}, "a") as calls:
        calls.write(merchant + "\\n")
    if merchant == "shop 3":
        raise TimeoutError("no reply")
    return "Dining"
for _ in range(2):
    rows = pipelines.run_classifier(spark, requests, categories(spark), ask, {os.path.join(workdir, "run")!r}).collect()
assert len(rows) == 9 and {{r.error for r in rows if r.category is None}} == {{"no reply"}}
"""
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    with open(os.path.join(workdir, "calls")) as calls:
        assert sorted(calls.read().split("\n")[:-1]) == [f"shop {k}" for k in range(9)]
