"""Test statistical corrections against brute-force references and model accuracy on the holdout period."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from answergauge.definitions import REASON_TAGS
from answergauge.frames import union_by_name
from answergauge.learning import queries, raking, themes
from answergauge.learning.shrinkage import PRIOR_LIMITS, Histogram, fit_beta_prior
from answergauge.plans.models import Models
from answergauge.plans.periods import PREVIOUS_START
from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    days_after_monday,
    index_by_key,
    event,
    run_plain_sql,
    make_feedback,
    make_raw_tables,
    write_data_dir,
)


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_period_events(data_dir: str, period: str) -> list[dict]:
    return [
        row
        for row in run_plain_sql("window_events", data_dir)
        if row["period"] == period
    ]


def column(rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def test_score_intervals_match_event_level_bootstrap(spark, data_dir):
    intervals = queries.quality_score_intervals(spark, data_dir).collect()
    weeks = run_plain_sql("quality_weekly", data_dir)
    observed = [
        (week["week_start"], week["event_count"], week["quality_score"])
        for week in weeks
    ]
    assert_same_rows([row[:3] for row in intervals], observed)

    events = run_plain_sql("window_events", data_dir)
    rng = np.random.default_rng(0)
    for week in intervals:
        assert 0 <= week.score_lower <= week.score_upper <= 100
        rows = [row for row in events if row["week_start"] == week.week_start]
        valid = column(rows, "valid_feedback_count")
        latency = column(rows, "response_latency_ms")
        if (valid > 0).sum() >= 100:
            feedback_points = 50 * column(
                rows, "positive_feedback_count"
            ) - 30 * column(rows, "critical_issue_count")
            sample_idx = rng.integers(len(rows), size=(3_000, len(rows)))
            slo_rate = (latency[sample_idx] <= 5000).sum(1) / (
                latency[sample_idx] >= 0
            ).sum(1)
            scores = (
                30
                + feedback_points[sample_idx].sum(1) / valid[sample_idx].sum(1)
                + 20 * slo_rate
            )
            lower, upper = np.quantile(scores, [0.025, 0.975])
            assert week[3:] == pytest.approx((lower, upper), abs=0.08 * (upper - lower))


def test_score_intervals_are_deterministic_and_null_without_score(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        raw_events=[
            event("unrated", created_at=days_after_monday(-7)),
            *[event(str(i)) for i in range(50)],
        ],
        raw_feedback=[
            make_feedback(str(i), str(i % 23), thumbs=1 if i % 3 else -1)
            for i in range(40)
        ],
    )
    first, second = (
        index_by_key(queries.quality_score_intervals(spark, data_dir), "week_start")
        for _ in range(2)
    )
    assert first == second and first[days_after_monday(-7).date()][2:] == (
        None,
        None,
        None,
    )


def test_raked_weights_match_newtons_method(spark, data_dir):
    def get_features(row):
        latency = row["response_latency_ms"]
        return (
            row["module_tag"],
            row["user_role"],
            row["plan"],
            None if latency is None else latency > 5000,
        )

    events = run_plain_sql("window_events", data_dir)
    rated_cells = {get_features(row) for row in events if row["valid_feedback_count"]}
    levels = list({level for cell in rated_cells for level in enumerate(cell)})
    design = np.array(
        [
            [
                get_features(row) in rated_cells and get_features(row)[i] == value
                for i, value in levels
            ]
            for row in events
        ],
        dtype=float,
    ).reshape(len(events), len(levels))
    valid = column(events, "valid_feedback_count")
    positive = column(events, "positive_feedback_count")
    weights = np.full(len(events), len(events) / max(valid.sum(), 1))
    for _ in range(30):
        hessian = design.T @ (design * (weights * valid)[:, None])
        weights *= np.exp(
            design
            @ np.linalg.lstsq(hessian, design.T @ (1 - weights * valid), rcond=1e-10)[0]
        )

    expected = []
    for week in run_plain_sql("quality_weekly", data_dir):
        week_weights = weights * [
            row["week_start"] == week["week_start"] for row in events
        ]
        unweighted = (
            week["week_start"],
            week["valid_feedback_count"],
            week["positive_feedback_rate"],
        )
        expected.append(
            (
                *unweighted,
                float(week_weights @ valid),
                float(week_weights @ positive / (week_weights @ valid)),
            )
        )
    assert_same_rows(queries.raked_positive_rate(spark, data_dir), expected)


def test_raking_converges_with_nearly_collinear_features(spark):
    def make_cell(week: int, module: str, role: str, n_events: int, rated_every: int):
        return spark.range(n_events).selectExpr(
            f"date'{days_after_monday(7 * week).date()}' as week_start",
            f"'{module}' as module_tag",
            f"'{role}' as user_role",
            "'pro' as plan",
            "1000 as response_latency_ms",
            f"int(id % {rated_every} = 0) as valid_feedback_count",
            "0 as positive_feedback_count",
        )

    cells = [
        (0, "civile", "one", 30_000, 5),
        (1, "penale", "two", 30_000, 2),
        (2, "civile", "two", 1, 1),
    ]
    weeks = sorted(
        raking.raked_positive_rate(
            union_by_name(make_cell(*values) for values in cells)
        ).collect()
    )
    assert [
        week.weight_sum / week.valid_feedback_count for week in weeks
    ] == pytest.approx([5, 2, 1], rel=1e-9)


def log_likelihood(samples, alpha: float, beta: float) -> float:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        k * (log_beta(x + alpha, n - x + beta) - log_beta(alpha, beta))
        for (n, x), k in samples.items()
    )


def assert_maximizes_likelihood(samples: Counter, alpha: float, beta: float) -> None:
    grid = np.geomspace(*PRIOR_LIMITS, 40)
    scale_factors = (0.999, 1, 1.001)
    candidates = [(a, b) for a in grid for b in grid] + [
        (alpha * a, beta * b) for a in scale_factors for b in scale_factors
    ]
    best_log_likelihood = max(
        log_likelihood(samples, *np.clip(candidate, *PRIOR_LIMITS))
        for candidate in candidates
    )
    assert log_likelihood(samples, alpha, beta) >= best_log_likelihood - 1e-9
    assert all(PRIOR_LIMITS[0] <= value <= PRIOR_LIMITS[1] for value in (alpha, beta))


def test_rates_shrink_towards_maximum_likelihood_prior(spark, data_dir):
    rows = queries.shrunk_workspace_rates(spark, data_dir).collect()
    alpha, beta = rows[0][3:5] if rows else (1, 1)
    expected = []
    for row in run_plain_sql("workspace_period_metrics", data_dir):
        n = row["recent_valid_feedback_count"]
        x = int(n * (row["recent_positive_feedback_rate"] or 0) + 0.5)
        expected.append(
            (row["workspace_id"], n, x, alpha, beta, (x + alpha) / (n + alpha + beta))
        )
    assert_same_rows(rows, expected)
    assert_maximizes_likelihood(Counter(row[1:3] for row in rows), alpha, beta)


@pytest.mark.parametrize(
    "samples",
    [
        [(5, 5)] * 4,
        [(5, 0)] * 4,
        [(10, 7)] * 9,
        [(9, 9), (9, 0)],
        [(1, 1), (1, 0), (1, 1)],
        [(10**6, 10), (3, 2)],
    ],
    ids=["all up", "all down", "all alike", "opposites", "single votes", "one giant"],
)
def test_beta_prior_maximizes_likelihood_in_edge_cases(samples):
    counts = zip(*[(x, n - x, n) for n, x in samples])
    assert_maximizes_likelihood(
        Counter(samples),
        *fit_beta_prior(*[Histogram(Counter(c).items()) for c in counts]),
    )


def test_propensity_model_beats_base_rate_on_log_loss(spark, medium_dir):
    rows = queries.feedback_propensity_model(spark, medium_dir).collect()
    base_rate = (
        column(get_period_events(medium_dir, "previous_4w"), "valid_feedback_count") > 0
    ).mean()

    def log_loss(probability):
        return -np.log(
            np.where(column(rows, "has_feedback"), probability, 1 - probability)
        ).mean()

    assert log_loss(column(rows, "probability")) < 0.98 * log_loss(base_rate)


def test_negative_feedback_model_exceeds_auc_threshold(spark, medium_dir):
    rows = (
        queries.negative_feedback_model(spark, medium_dir)
        .where("valid_feedback_count > 0")
        .collect()
    )
    probability = column(rows, "probability")
    negative = column(rows, "negative_feedback_count")
    positive = column(rows, "valid_feedback_count") - negative
    concordance = (np.sign(probability[:, None] - probability) + 1) / 2
    assert negative @ concordance @ positive / (negative.sum() * positive.sum()) > 0.62


def test_latency_model_beats_median_baseline_despite_timeouts(spark, medium_dir):
    rows = queries.expected_latency_model(spark, medium_dir).collect()
    baseline = np.nanmedian(
        column(get_period_events(medium_dir, "previous_4w"), "response_latency_ms")
    )

    def median_absolute_error(prediction):
        return np.nanmedian(np.abs(column(rows, "response_latency_ms") - prediction))

    assert median_absolute_error(
        column(rows, "expected_latency_ms")
    ) < 0.6 * median_absolute_error(baseline)


@pytest.mark.parametrize(
    ("data", "accuracy"), [("medium_dir", 0.55), ("large_dir", 0.75)]
)
def test_reason_tag_suggestions_exceed_accuracy_threshold(
    spark, request, data, accuracy
):
    rows = queries.reason_tag_suggestions(
        spark, request.getfixturevalue(data)
    ).collect()
    assert {row.suggested_tag for row in rows} <= set(REASON_TAGS)
    assert (
        np.mean(
            [
                r.suggested_tag == r.reason_tag
                for r in rows
                if r.reason_tag in REASON_TAGS
            ]
        )
        > accuracy
    )


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (queries.feedback_propensity_model, 1),
        (queries.negative_feedback_model, 1),
        (queries.expected_latency_model, math.inf),
    ],
)
def test_models_score_all_recent_events_without_label_leakage(
    spark, tmp_path, query, limit
):
    tables = make_messy_tables(seed=3)
    data_dir = write_data_dir(tmp_path / "as given", **tables)
    recent_ids = {row["event_id"] for row in get_period_events(data_dir, "recent_4w")}
    scores = {
        event_id: row[-1]
        for event_id, row in index_by_key(query(spark, data_dir), "event_id").items()
    }
    assert scores.keys() == recent_ids and all(
        0 < score < limit for score in scores.values()
    )

    tables["raw_feedback"] += [
        make_feedback(f"more on {event_id}", event_id, thumbs=-1)
        for event_id in recent_ids
    ]
    rescored = query(
        spark, write_data_dir(tmp_path / "more feedback", **tables)
    ).collect()
    assert {row.event_id: row[-1] for row in rescored} == pytest.approx(
        scores, rel=1e-6
    )


def test_models_return_defaults_without_usable_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        raw_events=[
            event("old", created_at=days_after_monday(-30), response_latency_ms=-1),
            event("new"),
        ],
        raw_feedback=[
            make_feedback("up", "old"),
            make_feedback("down", "new", thumbs=-1, free_text="made-up complaint"),
        ],
    )
    assert_same_rows(
        queries.feedback_propensity_model(spark, data_dir), [("new", True, 0.5)]
    )
    assert_same_rows(
        queries.negative_feedback_model(spark, data_dir), [("new", 1, 1, 0.5)]
    )
    assert_same_rows(
        queries.expected_latency_model(spark, data_dir), [("new", 1000, None)]
    )
    assert_same_rows(
        queries.reason_tag_suggestions(spark, data_dir), [("down", None, None)]
    )


def test_models_handle_single_training_example(spark, tmp_path):
    # The feedback comments are synthetic.
    data_dir = write_data_dir(
        tmp_path,
        raw_events=[
            event("old", created_at=days_after_monday(-30)),
            event("new", module_tag="unseen"),
        ],
        raw_feedback=[
            make_feedback(
                "taught",
                "old",
                thumbs=-1,
                reason_tag="slow",
                free_text="遅い",
                created_at=days_after_monday(-30),
            ),
            make_feedback(
                "undated",
                "gone",
                thumbs=-1,
                reason_tag="other",
                free_text="\t",
                created_at=None,
            ),
            make_feedback("blank", "new", thumbs=-1, free_text="  "),
        ],
    )
    assert queries.expected_latency_model(spark, data_dir).first()[-1] == pytest.approx(
        1000, rel=0.01
    )
    assert_same_rows(
        queries.reason_tag_suggestions(spark, data_dir), [("undated", "other", "slow")]
    )


def themes_of(spark, comments: list[tuple[str, str, int]]):
    """Extract themes from synthetic comments given as (workspace_id, text, thumbs) tuples."""
    models = Models(
        make_raw_tables(
            spark,
            events=[
                event(str(i), workspace_id=workspace_id)
                for i, (workspace_id, _, _) in enumerate(comments)
            ],
            feedback=[
                make_feedback(
                    str(i),
                    str(i),
                    thumbs=thumbs,
                    reason_tag=None if i else "slow",
                    free_text=text,
                )
                for i, (_, text, thumbs) in enumerate(comments)
            ],
        )
    )
    return themes.extract_comment_themes(
        models.feedback, models.events, models.window
    ).drop("period", "module_tag")


def test_themes_must_occur_in_multiple_workspaces(spark):
    # The shared complaint follows a long preamble; the fictitious name appears in only one workspace.
    shared_comment = (
        "1 " * 5_000 + ". The EXPORT loses footnotes! mail jane.doe@firm.example"
    )
    comments = [
        *[(workspace_id, shared_comment, -1) for workspace_id in "abc"],
        *[("a", "client Mario Rossi", -1)] * 5,
        ("a", "???", -1),
    ]
    assert_same_rows(
        themes_of(spark, comments),
        [
            ("export + loses", "complaint", 3, 3, 2, 3),
            ("mail", "complaint", 3, 3, 2, 3),
            (themes.RARE_THEME, "neutral", 5, 5, 5, 1),
            (themes.WORDLESS_THEME, "neutral", 1, 1, 1, 1),
        ],
    )


def test_themes_distinguish_negation_and_count_only_standalone_subjects(spark):
    comments = [
        ("Mi convince (sul preavviso)", 1),
        ("Non mi convince (sul preavviso)", -1),
    ]
    comments += [("isn't ok", -1), ("no", -1), ("sul preavviso", 1)]
    themes_df = themes_of(
        spark,
        [
            (workspace_id, text, thumbs)
            for workspace_id in "abc"
            for text, thumbs in comments
        ],
    )
    complaints = [(theme, "complaint", 3) for theme in ("not convince", "not ok", "no")]
    expected = [("convince", "praise", 3), ("preavviso", "subject", 3), *complaints]
    assert_same_rows(themes_df.select("theme", "tone", "comment_count"), expected)


def test_themes_cover_all_comments_in_window_at_most_once_per_theme(spark, data_dir):
    event_ids = {
        row["event_id"] for row in run_plain_sql("window_events", data_dir)
    } - {None}
    comments = [
        row
        for row in run_plain_sql("stage_feedback", data_dir)
        if (row["free_text"] or "").strip(" ")
    ]
    expected = Counter(
        row["event_id"] for row in comments if row["event_id"] in event_ids
    )

    # Give each event a unique module_tag so the aggregated counts can be traced to its comments.
    models = Models.of(spark, data_dir)
    events_df = models.events_since(PREVIOUS_START).withColumn(
        "module_tag", F.col("event_id")
    )
    actual = Counter()
    for row in themes.extract_comment_themes(
        models.feedback, events_df, models.window
    ).collect():
        assert (
            row.unexplained_count
            <= row.negative_count
            <= row.comment_count
            <= expected[row.module_tag]
        )
        actual[row.module_tag] += row.comment_count
    assert actual >= expected
