"""Tests that compare approximate reports to exact results and evaluate models on held-out data."""

import itertools
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, col

from chatloom.analytics.abuse import approx_spam_variants
from chatloom.analytics.sketches import (
    approx_connection_durations,
    approx_room_authors,
    estimate_authors_between,
)
from chatloom.functions import sql
from chatloom.jobs import JOBS
from chatloom.messaging.audits import impersonation_audit
from chatloom.messaging.sql import CONNECTIONS
from chatloom.models import churn, forecast, recommendations, spam
from chatloom.models.authorship import authorship_check
from chatloom.models.segments import FEATURE_COLUMNS, user_segments
from chatloom.models.topics import room_topics
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    run_sql,
    user,
    write_tables,
)

MODEL_JOBS = [
    name for name, job in JOBS.items() if job.__module__.startswith("chatloom.models")
]


def area_under_curve(scores_df, label_col: str) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    pdf = scores_df.select(label_col, "score").toPandas()
    positive_ranks = pdf["score"].rank()[pdf[label_col]]
    n_positive = pdf[label_col].sum()
    return (positive_ranks.mean() - (n_positive + 1) / 2) / (len(pdf) - n_positive)


def test_distinct_author_estimates_are_within_tolerance(spark, large_dir, output_dir):
    exact_sql = f"""
        WITH posts AS (SELECT room_id, user_id, {sql.week("date_added")} AS posted FROM messages)
        SELECT week_authors, count(DISTINCT user_id) FILTER (posted = week) AS in_week,
               authors_so_far, count(DISTINCT user_id) AS so_far,
               n_messages, count(*) FILTER (posted = week) AS n_posts
        FROM result JOIN posts USING (room_id) WHERE posted <= week
        GROUP BY room_id, week, n_messages, week_authors, authors_so_far"""
    result_df = approx_room_authors(spark, large_dir, output_dir)
    pairs = np.array(
        collect_sorted_rows(run_sql(large_dir, exact_sql, result=result_df))
    )
    estimates = pairs[:, [0, 2]]
    exact_counts = pairs[:, [1, 3]]
    assert (abs(estimates - exact_counts) <= np.maximum(1, 0.05 * exact_counts)).all()
    assert (pairs[:, 4] == pairs[:, 5]).all()
    assert pairs[:, 4].sum() == read_table(spark, large_dir, "messages").count()

    sketches_df = Store(spark, output_dir).read("author_sketches")
    february_df = estimate_authors_between(
        sketches_df, date(2025, 2, 3), date(2025, 2, 24)
    )
    exact_sql = """SELECT room_id, count(DISTINCT user_id) FROM messages
               WHERE date_added >= '2025-02-03' AND date_added < '2025-03-03' GROUP BY ALL"""
    assert dict(collect_sorted_rows(february_df)) == pytest.approx(
        dict(collect_sorted_rows(run_sql(large_dir, exact_sql))), 0.05
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_duration_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""WITH {CONNECTIONS}
        SELECT {sql.day("joined_at")}, list_sort(list(epoch_us(left_at) - epoch_us(joined_at)))
        FROM connections WHERE left_at IS NOT NULL GROUP BY ALL"""
    daily_pairs = zip(
        collect_sorted_rows(approx_connection_durations(spark, data_dir)),
        collect_sorted_rows(run_sql(data_dir, exact_sql)),
        strict=True,
    )
    for (day, n_closed, *estimates), (exact_day, durations) in daily_pairs:
        assert (day, n_closed) == (exact_day, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert any(
                abs(rank - quantile * n_closed) <= 0.002 * n_closed + 1
                for rank in ranks
            )


def test_spam_variants_have_no_false_positives_and_high_recall(spark, small_dir):
    exact_sql = f"""
        WITH texts AS (
            SELECT id, room_id, list_distinct({sql.terms("content")}) AS terms,
                   id IN (SELECT message_id FROM spam_labels WHERE is_spam) AS is_known
            FROM messages WHERE len(terms) >= 8
        ),
        uses AS (SELECT id, room_id, is_known, len(terms) AS size, unnest(terms) AS term FROM texts)
        SELECT a.id, a.room_id, b.id AS spam_id,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM uses a JOIN uses b USING (term) WHERE b.is_known AND NOT a.is_known
        GROUP BY a.id, a.room_id, b.id, a.size, b.size HAVING similarity >= 0.7"""
    exact_pairs = set(collect_sorted_rows(run_sql(small_dir, exact_sql)))
    matches = collect_sorted_rows(approx_spam_variants(spark, small_dir))
    assert exact_pairs.issuperset(matches)
    assert (
        len(matches)
        == len({row[0] for row in matches})
        >= 0.95 * len({row[0] for row in exact_pairs})
        > 0
    )


def test_spam_model_meets_holdout_auc_and_is_saved(spark, large_dir, output_dir):
    result_df = spam.spam_classifier(spark, large_dir, output_dir)
    assert area_under_curve(result_df.where("split = 'test'"), "label") >= 0.93
    splits_sql = """
        SELECT id, CASE WHEN bool_or(is_spam) IS NULL THEN 'unlabelled'
                        WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
               bool_or(is_spam) AS label
        FROM messages LEFT JOIN spam_labels ON message_id = id GROUP BY id"""
    assert_matches_sql(result_df.drop("score"), large_dir, splits_sql)
    assert PipelineModel.load(
        *Store(spark, output_dir).snapshot().folders("spam_model")
    ).stages


def test_churn_scores_rank_churned_users_higher(spark, large_dir):
    result_df = churn.churn_prediction(spark, large_dir)
    assert area_under_curve(result_df, "churned") >= 0.70
    labels_sql = """
        SELECT user_id, max(date_added) < '2025-03-17' AS churned FROM messages
        WHERE date_added >= '2025-02-17' AND date_added < '2025-03-31'
          AND user_id IN (SELECT id FROM users)
        GROUP BY user_id HAVING min(date_added) < '2025-03-17'"""
    assert_matches_sql(result_df.drop("score"), large_dir, labels_sql)


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    result_df = user_segments(spark, large_dir)
    features_sql = f"""
        SELECT user_id, count(*) AS n_messages, count(DISTINCT room_id) AS n_rooms,
               count(DISTINCT {sql.day("date_added")}) AS n_days, avg(len(content)) AS mean_chars
        FROM messages GROUP BY ALL"""
    assert_matches_sql(result_df.drop("segment"), large_dir, features_sql)

    pdf = result_df.toPandas()
    points, segments = (
        np.log1p(pdf[list(FEATURE_COLUMNS)].to_numpy()),
        pdf["segment"].to_numpy(),
    )
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


USAGE_CTE = """
    WITH usage AS (
        SELECT user_id, room_id, min(date_added) < '2025-03-17' AS is_known FROM messages
        WHERE user_id IN (SELECT id FROM users)
          AND room_id IN (SELECT id FROM rooms WHERE slug <> 'lobby') GROUP BY ALL
    ),
    known AS (SELECT user_id, room_id FROM usage WHERE is_known),
    candidates AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, room_id) AS rank
        FROM (FROM (SELECT DISTINCT user_id FROM known),
                   (SELECT room_id, count(*) AS n FROM known GROUP BY ALL))
        ANTI JOIN known USING (user_id, room_id)
    )"""


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    hits_template = (
        "(SELECT count(DISTINCT user_id) FROM {} JOIN usage USING (user_id, room_id))"
    )
    baseline_sql = "(FROM candidates WHERE rank <= 10)"
    hits_sql = f"{USAGE_CTE} SELECT {hits_template.format('result')}, {hits_template.format(baseline_sql)}"
    result_df = recommendations.room_recommendations(spark, large_dir)
    [(model_hits, popularity_hits)] = collect_sorted_rows(
        run_sql(large_dir, hits_sql, result=result_df)
    )
    assert model_hits > 2 * popularity_hits


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_each_user_gets_ten_unseen_rooms_or_all_candidates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = recommendations.room_recommendations(spark, data_dir)
    candidates = run_sql(data_dir, f"{USAGE_CTE} FROM candidates")
    expected_ranks = [
        row
        for row in collect_sorted_rows(candidates, "user_id", "rank")
        if row[1] <= 10
    ]
    assert collect_sorted_rows(result_df, "user_id", "position") == expected_ranks
    recommended = set(collect_sorted_rows(result_df, "user_id", "room_id"))
    assert len(recommended) == len(expected_ranks) and recommended <= set(
        collect_sorted_rows(candidates, "user_id", "room_id")
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, large_dir):
    errors_sql = f"""
        WITH daily AS (
            SELECT room_id, {sql.day("date_added")} AS day, count(*) AS n FROM messages GROUP BY ALL
        )
        SELECT sum((forecast - actual) ** 2), sum((coalesce(before, 0) - actual) ** 2),
               sum(actual ** 2), bool_and(actual = coalesce(n, 0) AND forecast >= 0)
                   AND count(forecast) = 7 * (SELECT count(*) FROM rooms)
        FROM result LEFT JOIN daily USING (room_id, day)
        LEFT JOIN (SELECT room_id, day + 7 AS day, n AS before FROM daily) USING (room_id, day)"""
    result_df = forecast.room_traffic_forecast(spark, large_dir)
    [(model_sse, last_week_sse, zero_sse, is_complete)] = collect_sorted_rows(
        run_sql(large_dir, errors_sql, result=result_df)
    )
    assert is_complete and model_sse < min(last_week_sse, zero_sse)


def test_fixed_weekly_pattern_is_forecast_exactly(spark, tmp_path):
    """One room is active only on Mondays and one only on Tuesdays, unlike the global pattern."""
    monday = datetime(2025, 3, 24, 12, tzinfo=UTC)
    posts = itertools.product(range(1, 9), [(1, 0), (1, 0), (2, 1)])
    data_dir = write_tables(
        tmp_path,
        rooms=[(room_id, "Room", f"room{room_id}") for room_id in (1, 2, 3)],
        messages=[
            (message_id, room_id, 1, "", monday + timedelta(weekday, weeks=-weeks_back))
            for message_id, (weeks_back, (room_id, weekday)) in enumerate(posts)
        ],
    )
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(forecast.room_traffic_forecast(spark, data_dir))
    ]
    assert forecasts == pytest.approx(
        [2, 0, 0, 0, 0, 0, 0] + [0, 1, 0, 0, 0, 0, 0] + [0] * 7
    )


def test_topic_keywords_match_room_vocabulary(spark, small_dir):
    metrics_sql = f"""
        WITH used AS (SELECT DISTINCT room_id, unnest({sql.terms("content")}) AS term
                      FROM messages),
        tags AS (SELECT room_id, unnest(string_split(keywords, ' ')) AS term
                 FROM result WHERE position = 1)
        SELECT avg((used.term IS NOT NULL)::INT), avg(n_rooms) / (SELECT count(*) FROM rooms),
               count(DISTINCT room_id) / (SELECT count(DISTINCT room_id) FROM messages)
        FROM tags LEFT JOIN used USING (room_id, term)
        JOIN (SELECT term, count(*) AS n_rooms FROM used GROUP BY ALL) USING (term)"""
    [(keyword_precision, mean_room_frequency, room_coverage)] = collect_sorted_rows(
        run_sql(small_dir, metrics_sql, result=room_topics(spark, small_dir))
    )
    assert (
        keyword_precision > 0.6 and mean_room_frequency < 0.15 and room_coverage > 0.85
    )


def test_topics_cover_all_terms_and_rooms(spark, tmp_path):
    """Each group of three rooms shares 50 unique terms (5,000 total). The last room has none."""
    texts = [
        " ".join(f"t{room // 3}x{n}" for n in range(50)) for room in range(300)
    ] + [""]
    data_dir = write_tables(
        tmp_path,
        rooms=[(room, "Room", f"room{room}") for room in range(len(texts))],
        messages=[(n, n // 2, 1, texts[n // 2], at(0)) for n in range(2 * len(texts))],
    )
    shares = collect_sorted_rows(room_topics(spark, data_dir), "room_id", "share")
    assert shares == [(room, 1.0) for room in range(300)] + [(300, 0.0)]


def test_impersonated_frames_get_lower_authorship_scores(spark, large_dir):
    impersonated_df = impersonation_audit(spark, large_dir).where(
        "verdict = 'other_user'"
    )
    result_df = authorship_check(spark, large_dir).join(
        impersonated_df, "frame_id", "left"
    )
    result_df = result_df.withColumn("is_genuine", col("verdict").isNull())
    assert area_under_curve(result_df, "is_genuine") > 0.8
    flag_rates = dict(
        collect_sorted_rows(
            result_df.groupBy("is_genuine").agg(avg(col("flagged").cast("int")))
        )
    )
    assert flag_rates[True] < 0.05 and flag_rates[False] > 3 * flag_rates[True]


@pytest.mark.parametrize(
    ("name", "cutoff", "output"),
    [
        ("churn_prediction", churn.CUTOFF.date(), ("user_id", "score")),
        (
            "room_recommendations",
            recommendations.CUTOFF.date(),
            ("user_id", "position", "room_id"),
        ),
        ("room_traffic_forecast", forecast.FORECAST_START, ("room_id", "forecast")),
        ("spam_classifier", date.max, ("id", "score")),
    ],
)
def test_no_leakage_from_held_out_data(
    spark, awkward_dir, tmp_path, name, cutoff, output
):
    tables = generate_edge_case_tables()
    tables["messages"] = [row for row in tables["messages"] if row[-1].date() < cutoff]
    tables["spam_labels"] = [
        row for row in tables["spam_labels"] if row[0] % spam.TEST_SPLIT_MODULUS
    ]
    tables["users"] = [
        (user_id, username, True, joined, None)
        for user_id, username, _, joined, _ in tables["users"]
    ]
    with_holdout = collect_sorted_rows(JOBS[name](spark, awkward_dir), *output)
    without_holdout = collect_sorted_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables)), *output
    )
    np.testing.assert_allclose(with_holdout, without_holdout, rtol=1e-6)
    assert len({row[-1] for row in with_holdout}) > 1


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_handle_degenerate_training_data(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        rooms=[(1, "Dev", "dev")],
        users=[user(1, "ann"), user(2, "bob")],
        messages=[(n, 1, n, "", at(-30 * 86400)) for n in (1, 2)],
        spam_labels=[(1, True, at(0)), (2, True, at(0))],
    )
    assert all(
        None not in row for row in collect_sorted_rows(JOBS[name](spark, data_dir))
    )
