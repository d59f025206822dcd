"""Physical plans: pushdown, shuffles and where Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from wordmill.operators.words import split_words
from wordmill.plans import consumers, dumps, model, online
from wordmill.sources.topics import read_records

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_splitting_does_not_shuffle(spark, sf01):
    recs = read_records(spark, f"{sf01}/offline_input.parquet")
    plan = plan_of(split_words(recs))
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_topic_and_null_filters_reach_the_scan(spark, sf01):
    plan = plan_of(online.online_word_counts(spark, sf01))
    assert "EqualTo(topic,online.input)" in plan
    assert "IsNotNull(value)" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


JVM_ONLY = {
    "online_word_counts": online.online_word_counts,
    "promotion_events": online.promotion_events,
    "threshold_sweep": online.threshold_sweep,
    "top_online_values": online.top_online_values,
    "hot_value_share_by_hour": online.hot_value_share_by_hour,
    "word_model": model.word_model,
    "model_word_frequency": model.model_word_frequency,
    "offline_record_token_stats": model.offline_record_token_stats,
    "out_of_order_records": dumps.out_of_order_records,
    "offset_gap_report": dumps.offset_gap_report,
    "record_quality_report": dumps.record_quality_report,
    "consumer_lag": consumers.consumer_lag,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_batch_reports_stay_in_the_jvm(spark, sf01, name):
    plan = plan_of(JVM_ONLY[name](spark, sf01))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_dedupe_is_a_hash_aggregate(spark, sf01):
    plan = plan_of(online.online_word_counts(spark, sf01))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_fifth_record_is_limited_before_the_shuffle(spark, sf01):
    plan = plan_of(online.promotion_events(spark, sf01))
    assert plan.count("WindowGroupLimit") >= 2
