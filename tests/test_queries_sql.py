"""Each query that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from clickflow.plans import history, prediction, quality, reports, tuning
from clickflow.plans import preparation as prep

CASES = [
    (reports.click_rate_by_os_channel, reports.CLICK_RATE_BY_OS_CHANNEL_SQL),
    (reports.click_rate_by_publisher, reports.CLICK_RATE_BY_PUBLISHER_SQL),
    (reports.click_rate_by_exchange_type, reports.CLICK_RATE_BY_EXCHANGE_TYPE_SQL),
    (reports.click_rate_by_size, reports.CLICK_RATE_BY_SIZE_SQL),
    (reports.click_rate_by_interest_tag, reports.CLICK_RATE_BY_INTEREST_TAG_SQL),
    (reports.click_rate_by_hour, reports.CLICK_RATE_BY_HOUR_SQL),
    (reports.daily_impressions_clicks, reports.DAILY_IMPRESSIONS_CLICKS_SQL),
    (reports.bidfloor_stats_by_exchange, reports.BIDFLOOR_STATS_BY_EXCHANGE_SQL),
    (reports.top_publishers, reports.TOP_PUBLISHERS_SQL),
    (reports.user_activity_profile, reports.USER_ACTIVITY_PROFILE_SQL),
    (reports.publisher_click_trend, reports.PUBLISHER_CLICK_TREND_SQL),
    (prep.clean_impressions, prep.CLEAN_IMPRESSIONS_SQL),
    (prep.clean_requests, prep.CLEAN_REQUESTS_SQL),
    (prep.fill_defaults, prep.FILL_DEFAULTS_SQL),
    (prep.encode_channel, prep.ENCODE_CHANNEL_SQL),
    (prep.normalize_os, prep.NORMALIZE_OS_SQL),
    (prep.stringify_size, prep.STRINGIFY_SIZE_SQL),
    (prep.replace_null_literals, prep.REPLACE_NULL_LITERALS_SQL),
    (prep.strip_subcategories, prep.STRIP_SUBCATEGORIES_SQL),
    (prep.strip_subcategories_whole, prep.STRIP_SUBCATEGORIES_WHOLE_SQL),
    (prep.filter_interest_tags, prep.FILTER_INTEREST_TAGS_SQL),
    (prep.encode_label, prep.ENCODE_LABEL_SQL),
    (prep.decode_label, prep.DECODE_LABEL_SQL),
    (prep.class_balance, prep.CLASS_BALANCE_SQL),
    (prep.add_class_weights, prep.ADD_CLASS_WEIGHTS_SQL),
    (prep.split_train_test, prep.SPLIT_TRAIN_TEST_SQL),
    (prep.split_summary, prep.SPLIT_SUMMARY_SQL),
    (prep.fit_vocabulary, prep.FIT_VOCABULARY_SQL),
    (quality.label_conflicts, quality.LABEL_CONFLICTS_SQL),
    (quality.os_raw_value_audit, quality.OS_RAW_VALUE_AUDIT_SQL),
    (quality.interest_tag_audit, quality.INTEREST_TAG_AUDIT_SQL),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.duplicate_impressions_report, quality.DUPLICATE_IMPRESSIONS_REPORT_SQL),
    (quality.category_share_drift, quality.CATEGORY_SHARE_DRIFT_SQL),
    (quality.unseen_value_rate, quality.UNSEEN_VALUE_RATE_SQL),
    (prep.vocabulary_sizes, prep.VOCABULARY_SIZES_SQL),
    (prep.apply_vocabulary, prep.APPLY_VOCABULARY_SQL),
]
CASES.append((prediction.incremental_vocabulary_update, prep.INCREMENTAL_VOCABULARY_UPDATE_SQL))
CASES.append((tuning.interest_tag_vocabulary, tuning.INTEREST_TAG_VOCABULARY_SQL))
CASES.append((reports.zero_click_publishers, reports.ZERO_CLICK_PUBLISHERS_SQL))
CASES.append((history.click_history_features, history.CLICK_HISTORY_FEATURES_SQL))


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("impressions", "bid_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    got = _canon(tuple(r) for r in query(spark, folder).collect())
    want = _canon(_duck(folder, sql))
    assert got == want
