"""Test the ML jobs for holdout accuracy, data leakage, and handling of small or empty inputs.

All prompts and identifiers in this module are synthetic test data.
"""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from promptaudit.learning import (
    forecast,
    offender_risk,
    pii_detector,
    segments,
    topics,
    unusual_days,
)
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    PII_EVENTS,
    PROMPT_REQUESTS,
    PROMPT_REVIEWS,
    REQUEST_LOGS,
    USERS,
)
from tests.building import (
    NOON,
    event,
    create_dataframe,
    log_row,
    request,
    read_stored_rows,
    user,
    write_tables,
)
from tests.comparing import assert_same_rows


def area_under_roc(rows, score_col):
    pos_scores = np.array([row[score_col] for row in rows if row.offended])[:, None]
    neg_scores = np.array([row[score_col] for row in rows if not row.offended])
    return np.mean(pos_scores > neg_scores) + np.mean(pos_scores == neg_scores) / 2


def test_pii_detector_meets_f1_threshold_on_holdout_set(spark, sample_dir, tmp_path):
    reviews = sorted(
        read_stored_rows(sample_dir, PROMPT_REVIEWS), key=lambda row: row["review_id"]
    )
    labels = {
        row["request_id"]: row["has_pii"]
        for row in reviews
        if row["has_pii"] is not None
    }
    requests = read_stored_rows(sample_dir, PROMPT_REQUESTS)
    scores = pii_detector.run_pii_detector(spark, sample_dir, str(tmp_path)).collect()
    scannable_ids = {
        row["request_id"] for row in requests if row["message"] is not None
    }
    assert sorted(row.request_id for row in scores) == sorted(scannable_ids)

    holdout_rows = [row for row in scores if row.held_out and row.request_id in labels]
    confusion = Counter(
        (row.predicted_pii, labels[row.request_id]) for row in holdout_rows
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    assert f1 >= 0.85
    metrics = spark.read.parquet(f"{tmp_path}/detector_quality.parquet").first()
    assert metrics.f1 == pytest.approx(f1)


def test_holdout_labels_do_not_affect_scores(spark, tmp_path):
    requests = [request(n, f"tax id {n}" if n % 2 else f"part {n}") for n in range(40)]
    requests += [request(40, ""), request(41, None), requests[0]]

    def score_requests(flipped):
        reviews = [
            {
                "review_id": n,
                "request_id": n,
                "has_pii": (n % 2 == 1) != (flipped and n % 5 == 0),
            }
            for n in range(42)
        ]
        tables = {PROMPT_REQUESTS: requests, PROMPT_REVIEWS: reviews}
        data_dir = write_tables(tmp_path / str(flipped), tables)
        return pii_detector.query_learned_pii_detector(spark, data_dir)

    assert_same_rows(score_requests(False), score_requests(True))


def test_risk_model_auc_is_comparable_to_baseline_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    events = read_stored_rows(sample_dir, AUDIT_EVENTS)
    users = read_stored_rows(sample_dir, USERS)
    max_ts = max(row["event_timestamp"] for row in events)
    history = [
        row for row in events if row["event_timestamp"] <= max_ts - timedelta(days=28)
    ]
    past_blocks, total_blocks = (
        Counter(row["user_id"] for row in rows if row["routing_decision"] == "BLOCKED")
        for rows in (history, events)
    )
    known_ids = {row["user_id"] for row in history} & {row["user_id"] for row in users}
    scores = offender_risk.run_offender_risk(
        spark, sample_dir, str(tmp_path / "out")
    ).collect()
    expected = [
        (uid, past_blocks[uid], total_blocks[uid] - past_blocks[uid] > 3)
        for uid in known_ids
    ]
    assert_same_rows([row[:3] for row in scores], expected)
    assert (
        area_under_roc(scores, "risk_score")
        >= area_under_roc(scores, "past_blocked") - 0.05
    )
    metrics = spark.read.parquet(f"{tmp_path}/out/risk_quality.parquet").first()
    assert metrics[:2] == (len(known_ids), sum(offended for *_, offended in expected))
    errors = [row.risk_score - row.offended for row in scores]
    assert metrics.brier_score == pytest.approx(np.mean(np.square(errors)))
    assert metrics.model_auc == pytest.approx(area_under_roc(scores, "risk_score"))
    assert metrics.past_blocked_auc == pytest.approx(
        area_under_roc(scores, "past_blocked")
    )
    assert metrics.method == "logistic_regression"

    history_dir = write_tables(
        tmp_path, {AUDIT_EVENTS: [*history, event(1, max_ts)], USERS: users}
    )
    history_scores_df = offender_risk.query_offender_risk_model(spark, history_dir)
    expected = [(row.user_id, row.risk_score) for row in scores]
    assert_same_rows(history_scores_df.select("user_id", "risk_score"), expected)


def test_short_history_falls_back_to_persisted_base_rate_model(spark, tmp_path):
    tables = {
        USERS: [user(1)],
        AUDIT_EVENTS: [event(1), event(2, NOON + timedelta(days=60))],
    }
    risk_df = offender_risk.run_offender_risk(
        spark, write_tables(tmp_path, tables), str(tmp_path)
    )
    assert_same_rows(risk_df, [(1, 0, False, 0.333333)])
    assert PipelineModel.load(f"{tmp_path}/risk_model").stages
    assert (
        spark.read.parquet(f"{tmp_path}/risk_quality.parquet").first().method
        == "base_rate"
    )


def test_single_class_labels_produce_constant_scores(spark, tmp_path):
    requests = [request(n, f"tax id {n}" if n % 2 else "lunch") for n in range(10)]
    reviews = [{"review_id": n, "request_id": n, "has_pii": True} for n in (1, 3)]
    data_dir = write_tables(
        tmp_path, {PROMPT_REQUESTS: requests, PROMPT_REVIEWS: reviews}
    )
    scores = pii_detector.query_learned_pii_detector(spark, data_dir).collect()
    assert [row.score for row in scores] == [0.75] * 10


def test_forecast_uses_full_history_and_downweights_older_days(spark):
    def forecast_first_day(spike_week):
        baseline = [event(n, NOON + timedelta(days=n)) for n in range(7 * 22)]
        spike = [event(900 + n, NOON + timedelta(weeks=spike_week)) for n in range(9)]
        df = forecast.forecast_daily_spend(
            create_dataframe(spark, AUDIT_EVENTS, baseline + spike)
        )
        return df.first().forecast_requests

    assert 1e-6 < abs(forecast_first_day(0) - 1) < abs(forecast_first_day(19) - 1) / 10


def test_forecast_error_is_comparable_to_four_week_seasonal_baseline(spark, sample_dir):
    actual = {"requests": Counter(), "cost": Counter()}
    for row in read_stored_rows(sample_dir, AUDIT_EVENTS):
        actual["requests"][row["event_timestamp"].date()] += 1
        actual["cost"][row["event_timestamp"].date()] += float(row["cost_usd"])
    forecasts = forecast.query_daily_spend_forecast(spark, sample_dir).collect()
    start = max(actual["requests"]) - timedelta(days=13)
    assert [row.event_date for row in forecasts] == [
        start + timedelta(days=n) for n in range(14)
    ]
    for measure, by_date in actual.items():
        observed = np.array([by_date[row.event_date] for row in forecasts])
        prior_four_weeks = np.array(
            [by_date[start + timedelta(days=n)] for n in range(-28, 0)]
        )
        baseline = np.tile(prior_four_weeks.reshape(4, 7).mean(axis=0), 2)
        assert [row[f"actual_{measure}"] for row in forecasts] == pytest.approx(
            observed
        )
        abs_error = abs(
            observed - [row[f"forecast_{measure}"] for row in forecasts]
        ).sum()
        assert abs_error <= abs(observed - baseline).sum() + 0.1 * observed.sum()


def test_forecast_excludes_holdout_period_from_training(spark):
    baseline = [event(n, NOON + timedelta(days=n)) for n in range(42)]
    spike = [event(100 + n, NOON + timedelta(days=28)) for n in range(50)]
    forecasts = forecast.forecast_daily_spend(
        create_dataframe(spark, AUDIT_EVENTS, baseline + spike)
    ).collect()
    assert [row.forecast_requests for row in forecasts] == pytest.approx([1.0] * 14)


def test_segment_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    rows = segments.run_user_segments(spark, sample_dir, str(tmp_path)).collect()
    user_events = {row["user_id"]: [] for row in read_stored_rows(sample_dir, USERS)}
    for row in read_stored_rows(sample_dir, AUDIT_EVENTS):
        tokens = row["prompt_tokens"] + row["response_tokens"]
        user_events.get(row["user_id"], []).append(
            (row["routing_decision"] == "BLOCKED", tokens)
        )
    expected = [
        (uid, len(events), *np.mean(events, axis=0))
        for uid, events in user_events.items()
        if events
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.array(
        [
            (np.log(r.total_events), r.block_share, np.log1p(max(r.avg_tokens, 0)))
            for r in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    expected_profiles = [(n, int((labels == n).sum()), *centroids[n]) for n in range(5)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/segment_profiles.parquet"), expected_profiles
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_user_profiles_get_one_segment_each(spark, tmp_path, kinds):
    events = [event(n, user_id=n, prompt_tokens=10 ** (n % kinds)) for n in range(15)]
    data_dir = write_tables(
        tmp_path, {AUDIT_EVENTS: events, USERS: map(user, range(15))}
    )
    avg_tokens_by_segment = defaultdict(set)
    for row in segments.query_user_segments(spark, data_dir).collect():
        avg_tokens_by_segment[row.segment].add(row.avg_tokens)
    assert [len(averages) for averages in avg_tokens_by_segment.values()] == [1] * kinds


def test_topics_separate_use_cases_and_exclude_pii(spark):
    prompts = {"Loans": "Approve the mortgage of", "Travel": "Book the flight of"}
    log_rows = [
        log_row(
            n,
            user_id=f"u{n}",
            use_case=use_case,
            original_input=f"{prompt} ann@mail.test",
            log_action="BLOCKED",
        )
        for n, (use_case, prompt) in enumerate([*prompts.items()] * 10)
    ]
    for n, text in enumerate(["1111 2222 3333 4444", None], 50):
        log_rows.append(
            log_row(n, use_case="Cards", original_input=text, log_action="BLOCKED")
        )
    topic_rows = topics.summarize_blocked_topics(
        create_dataframe(spark, REQUEST_LOGS, [*log_rows, log_row(99)])
    ).collect()
    actual = [
        (row.top_use_case, row.prompt_count, sorted(row.top_words))
        for row in topic_rows
    ]
    expected = [
        ("loans", 10, ["approve", "mortgage"]),
        ("travel", 10, ["book", "flight"]),
    ]
    assert_same_rows(actual, [*expected, ("cards", 2, [])])
    assert topic_rows[0].prompt_share == pytest.approx(10 / 22)


def test_topics_align_with_use_cases_and_cover_all_blocked_prompts(spark, sample_dir):
    topic_rows = topics.query_blocked_prompt_topics(spark, sample_dir).collect()
    action_counts = Counter(
        row["log_action"] for row in read_stored_rows(sample_dir, REQUEST_LOGS)
    )
    assert sum(row.prompt_count for row in topic_rows) == action_counts["BLOCKED"]
    assert sum(row.prompt_share * row.top_use_case_share for row in topic_rows) > 0.75


def test_anomaly_detection_meets_odds_ratio_and_recall_thresholds(spark, sample_dir):
    flagged = {
        row[:2]
        for row in unusual_days.query_unusual_user_days(spark, sample_dir).collect()
    }
    reviews = spark.read.parquet(f"{sample_dir}/user_day_reviews.parquet").collect()
    confusion = Counter(
        ((row.user_id, row.event_date) in flagged, row.is_unusual) for row in reviews
    )
    assert (
        confusion[True, True] / confusion[True, False]
        > 8 * confusion[False, True] / confusion[False, False]
    )
    assert confusion[True, True] > 0.4 * (
        confusion[True, True] + confusion[False, True]
    )


def test_overnight_block_burst_is_flagged_for_user_without_history(spark):
    baseline = [
        event(n, NOON + timedelta(days=n // 4), user_id=n % 2) for n in range(80)
    ]
    burst_ts = NOON + timedelta(days=30, hours=-9)
    burst = [event(100 + n, burst_ts, "BLOCKED", user_id=7) for n in range(30)]
    events_df = create_dataframe(
        spark, AUDIT_EVENTS, [*baseline, *burst, event(200, user_id=8)]
    )
    anomalies_df = unusual_days.detect_anomalous_user_days(
        events_df, PII_EVENTS.empty(spark)
    )
    assert_same_rows(
        anomalies_df.select("user_id", "other_days", "anomaly_rank"), [(7, 0, 1)]
    )


def test_overnight_block_burst_is_the_only_anomaly(spark):
    baseline = [
        event(n, NOON + timedelta(days=n // 4), user_id=n % 2) for n in range(80)
    ]
    burst_ts = NOON + timedelta(days=30, hours=-9)
    burst = [event(100 + n, burst_ts, "BLOCKED") for n in range(30)]
    events_df = create_dataframe(spark, AUDIT_EVENTS, baseline + burst)
    anomalies_df = unusual_days.detect_anomalous_user_days(
        events_df, PII_EVENTS.empty(spark)
    )
    assert_same_rows(
        anomalies_df.select("user_id", "event_date", "anomaly_rank"),
        [(1, burst_ts.date(), 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        pii_detector.query_learned_pii_detector,
        offender_risk.query_offender_risk_model,
        forecast.query_daily_spend_forecast,
        segments.query_user_segments,
        topics.query_blocked_prompt_topics,
        unusual_days.query_unusual_user_days,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
