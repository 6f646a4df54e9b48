"""Jobs over stored log lines, each compared with its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from loglens.plans import logs
from tests.compare import assert_same, duck

CASES = [
    ("select_labels", logs.select_labels, logs.SELECT_LABELS_SQL),
    ("time_range", logs.time_range, logs.TIME_RANGE_SQL),
    ("oldest_first", logs.oldest_first, logs.OLDEST_FIRST_SQL),
    ("line_contains_filter", logs.line_contains_filter, logs.LINE_CONTAINS_FILTER_SQL),
    ("line_regex_filter", logs.line_regex_filter, logs.LINE_REGEX_FILTER_SQL),
    ("lines_with_labels", logs.lines_with_labels, logs.LINES_WITH_LABELS_SQL),
    ("tokenize", logs.tokenize, logs.TOKENIZE_SQL),
    ("word_count", logs.word_count, logs.WORD_COUNT_SQL),
    ("word_bigram_count", logs.word_bigram_count, logs.WORD_BIGRAM_COUNT_SQL),
    ("word_count_by_host", logs.word_count_by_host, logs.WORD_COUNT_BY_HOST_SQL),
    ("top_words_per_job", logs.top_words_per_job, logs.TOP_WORDS_PER_JOB_SQL),
    ("line_volume_per_minute", logs.line_volume_per_minute, logs.LINE_VOLUME_PER_MINUTE_SQL),
    ("count_over_time_by_job", logs.count_over_time_by_job, logs.COUNT_OVER_TIME_BY_JOB_SQL),
    ("bytes_rate_per_stream_hourly", logs.bytes_rate_per_stream_hourly, logs.BYTES_RATE_PER_STREAM_HOURLY_SQL),
    ("error_lines_per_host_hour", logs.error_lines_per_host_hour, logs.ERROR_LINES_PER_HOST_HOUR_SQL),
    ("topk_streams_by_volume_daily", logs.topk_streams_by_volume_daily, logs.TOPK_STREAMS_BY_VOLUME_DAILY_SQL),
    ("late_arrival_share_daily", logs.late_arrival_share_daily, logs.LATE_ARRIVAL_SHARE_DAILY_SQL),
    ("duplicate_entries", logs.duplicate_entries, logs.DUPLICATE_ENTRIES_SQL),
    ("new_streams_per_day", logs.new_streams_per_day, logs.NEW_STREAMS_PER_DAY_SQL),
    ("label_cardinality", logs.label_cardinality, logs.LABEL_CARDINALITY_SQL),
    ("label_value_variants", logs.label_value_variants, logs.LABEL_VALUE_VARIANTS_SQL),
    ("export_logs_partitioned", logs.export_logs_partitioned, logs.EXPORT_LOGS_PARTITIONED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_empty_label_selection_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        logs.select_labels(spark, sf0001, {})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_bounds_reach_the_scan(spark, sf001):
    plan = _plan(logs.time_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,1709251200000000000)" in plan


def test_label_selection_broadcasts_the_streams(spark, sf001):
    plan = _plan(logs.select_labels(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "SortMergeJoin" not in plan


def test_word_count_combines_before_the_shuffle(spark, sf001):
    plan = _plan(logs.word_count(spark, sf001))
    assert "partial_count" in plan and "ReadSchema: struct<value:string>" in plan
