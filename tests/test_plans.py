"""Physical-plan checks: pushdown, pruning, no Python outside the stages that need it."""

import contextlib
import io
import re

import pytest

from digestline.plans import feedback_jobs as fj
from digestline.plans import touchpoint_jobs as tp

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_link_filter_and_pruning_reach_every_export_scan(spark, sf0001):
    from digestline.operators import activities as act
    from digestline.sources.exports import read_exports

    text = plan(act.to_touchpoints(read_exports(spark, sf0001)))
    assert text.count("PushedFilters: [IsNotNull(regardingobjectid)]") == 3
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 3
    for line in schemas:
        assert "LogicalName" not in line and "createdon" not in line and "sender" not in line


def test_route_filter_is_pushed_and_capped_prompts_limit_map_side(spark, sf0001):
    assert "EqualTo(route,feedback/{id})" in plan(fj.lookup_feedback(spark, sf0001))
    text = plan(tp.build_prompts_capped(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2


def test_prompt_assembly_scans_the_table_once(spark, sf0001):
    text = plan(tp.build_prompts(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_exploded_words_are_not_broadcast(spark, sf0001):
    text = plan(fj.summary_support_audit(spark, sf0001))
    joins = re.findall(r"^\(\d+\) (\w*Join).*\nLeft keys \[2\]: \[customerId#\d+, word#\d+\]", text, flags=re.M)
    assert joins == ["SortMergeJoin"]


def test_documents_are_not_shuffled_to_meet_few_hosts(spark):
    from digestline.llm.host_rules import keep_good_documents

    rows = [(i, f"h{i % 2}", " ".join(f"w{i}x{j}" for j in range(12))) for i in range(6)]
    docs = spark.sparkContext.parallelize(rows).toDF("doc_id long, source string, text string")  # of unknown size
    kept = keep_good_documents(docs)
    assert "SortMergeJoin" not in plan(kept) and kept.count() == len(rows)
