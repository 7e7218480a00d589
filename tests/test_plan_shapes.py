"""Physical plans: filters reach the scan, batch queries stay in the JVM, hot keys are split."""

from __future__ import annotations

import pytest

from linetally.plans import counts, models, people, running

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_age_bound_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(people.filter_min_age(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,18)]" in plan


def test_totals_read_only_needed_columns(spark, sf001):
    plan = plan_text(counts.agg_word_totals(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "build",
    [counts.agg_word_totals, counts.top_words_per_channel, counts.case_variant_report, running.running_sum_by_key],
)
def test_batch_queries_run_no_python(spark, sf001, build):
    plan = plan_text(build(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_running_count_is_partitioned_by_chunk_and_key(spark, sf001):
    plan = plan_text(running.running_count_ignore_case(spark, sf001))
    assert "hashpartitioning(chunk#" in plan
    assert "SinglePartition" not in plan


def test_top_k_per_channel_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(counts.top_words_per_channel(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_words_are_found_without_sorting_all_tokens(spark, sf001):
    plan = plan_text(running.new_word_first_seen(spark, sf001))
    assert "HashAggregate(keys=[word_key#" in plan and "partial_min(arrived_at" in plan


def test_word_table_has_one_row_per_word(spark):
    lines = spark.createDataFrame([(1, "x", "a b a"), (2, "y", "A c"), (3, "z", "")], "line_id LONG, channel STRING, line STRING")
    classes, words = models.train(lines)
    assert [c.channel for c in classes] == ["x", "y", "z"]
    assert sorted((r.w, r.n) for r in words.collect()) == [("a", 3), ("b", 1), ("c", 1)]
    assert [r.predicted for r in models.predict(lines, classes, words).orderBy("line_id").collect()][:2] == ["x", "y"]
