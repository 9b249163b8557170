"""Test reports that have no plain SQL equivalent against brute-force reference implementations."""

import hmac
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from answergauge.errors import ConfigurationError
from answergauge.plans.models import Models
from answergauge.reports import queries, sharing
from answergauge.reports.sketches import LATENCY_PERCENTILES, ACTIVITY_WINDOWS
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from tests.support import (
    assert_same_rows,
    days_after_monday,
    index_by_key,
    event,
    get_executed_plan,
    run_plain_sql,
    make_feedback,
    make_raw_tables,
    write_data_dir,
)

# Dummy secret used only in tests.
SECRET = "correct horse battery staple"


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_q_values_match_benjamini_hochberg_reference(spark, configure, data_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    z_tests = []
    for row in run_plain_sql("workspace_period_metrics", data_dir):
        n1 = row["recent_valid_feedback_count"]
        n2 = row["previous_valid_feedback_count"]
        if n1 and n2:
            p1 = row["recent_positive_feedback_rate"]
            p2 = row["previous_positive_feedback_rate"]
            pooled = (p1 * n1 + p2 * n2) / (n1 + n2)
            z = (
                0.0
                if pooled in (0, 1)
                else (p1 - p2) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
            )
            z_tests.append(
                (
                    row["workspace_id"],
                    100 * (p1 - p2),
                    z,
                    math.erfc(abs(z) / math.sqrt(2)),
                )
            )
    z_tests.sort(key=lambda test: test[3])
    scaled_p_values = [
        test[3] * len(z_tests) / rank for rank, test in enumerate(z_tests, 1)
    ]
    expected = [
        (*t, min(scaled_p_values[i:]), t[1] < 0 and min(scaled_p_values[i:]) <= 0.05)
        for i, t in enumerate(z_tests)
    ]
    assert_same_rows(queries.workspace_change_significance(spark, data_dir), expected)


def test_module_contributions_sum_to_score_change(spark, data_dir):
    def compute_score(period):
        rows = [
            row
            for row in run_plain_sql("window_events", data_dir)
            if row["period"] == period
        ]
        feedback_points = sum(
            50 * row["positive_feedback_count"] - 30 * row["critical_issue_count"]
            for row in rows
        )
        within_sla = [
            row["response_latency_ms"] <= 5000
            for row in rows
            if row["is_valid_latency"]
        ]
        return feedback_points / sum(
            row["valid_feedback_count"] for row in rows
        ) + 20 * sum(within_sla) / len(within_sla)

    contributions = [
        row.rate_points + row.mix_points
        for row in queries.score_change_attribution(spark, data_dir).collect()
    ]
    assert len(contributions) == len(
        run_plain_sql("module_period_comparison", data_dir)
    )
    assert not contributions or sum(contributions) == pytest.approx(
        compute_score("recent_4w") - compute_score("previous_4w")
    )


def test_traffic_shift_to_low_rated_module_has_only_mix_effect(spark, tmp_path):
    answers = [("civile", -30), ("penale", -30), ("civile", 0), *[("penale", 0)] * 3]
    data_dir = write_data_dir(
        tmp_path,
        raw_events=[
            event(str(i), module_tag=tag, created_at=days_after_monday(day))
            for i, (tag, day) in enumerate(answers)
        ],
        raw_feedback=[
            make_feedback(str(i), str(i), thumbs=1 if tag == "civile" else -1)
            for i, (tag, _) in enumerate(answers)
        ],
    )
    expected = [("civile", 1, 1, 0.0, -7.8125), ("penale", 1, 3, 0.0, -4.6875)]
    assert_same_rows(queries.score_change_attribution(spark, data_dir), expected)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_plain_sql("enrich_events", data_dir):
        if row["week_start"] and row["is_valid_latency"]:
            groups[row["week_start"], row["module_tag"]].append(
                float(row["response_latency_ms"])
            )
    estimates = index_by_key(
        queries.approx_latency_percentiles(spark, data_dir), "week_start", "module_tag"
    )
    assert estimates.keys() == groups.keys()
    for group_key, latencies in groups.items():
        latencies.sort()
        n = len(latencies)
        assert estimates[group_key].valid_latency_count == n
        for name, p in LATENCY_PERCENTILES.items():
            min_rank = max(math.floor((p - 0.002) * n), 1)
            max_rank = min(math.ceil((p + 0.002) * n) + 1, n)
            assert (
                latencies[min_rank - 1]
                <= estimates[group_key][name]
                <= latencies[max_rank - 1]
            )


def test_approx_active_users_are_close_to_exact_distinct_counts(spark, data_dir):
    by_module = defaultdict(lambda: defaultdict(list))
    for row in run_plain_sql("stage_events", data_dir):
        if row["event_date"]:
            by_module[row["module_tag"]][row["event_date"]].append(row)
    estimates = index_by_key(
        queries.approx_active_users(spark, data_dir), "module_tag", "event_date"
    )
    assert estimates.keys() == {
        (module, day) for module, days in by_module.items() for day in days
    }
    for (module, window_end), estimate in estimates.items():
        assert estimate.event_count == len(by_module[module][window_end])
        for name, (column, window_days) in ACTIVITY_WINDOWS.items():
            daily_rows = [
                rows
                for day, rows in by_module[module].items()
                if 0 <= (window_end - day).days < window_days
            ]
            assert is_within_tolerance(
                estimate[name],
                len({row[column] for rows in daily_rows for row in rows} - {None}),
            )


def test_column_profile_is_close_to_exact_distinct_counts(spark, data_dir):
    profile = index_by_key(
        queries.approx_column_profile(spark, data_dir), "source_name", "column_name"
    )
    assert len(profile) == 26
    for source in SOURCES:
        for name, values in (
            pq.read_table(f"{data_dir}/raw_{source}.parquet").to_pydict().items()
        ):
            row = profile[source, name]
            assert (row.row_count, row.null_count) == (len(values), values.count(None))
            assert is_within_tolerance(row.distinct_estimate, len(set(values) - {None}))


def test_review_sample_represents_each_stratum(spark, data_dir, tmp_path):
    strata = defaultdict(set)
    for row in run_plain_sql("window_events", data_dir):
        if row["period"] == "recent_4w" and row["event_id"] is not None:
            strata[row["country"], row["module_tag"]].add(row["event_id"])
    sample_df = queries.review_sample(spark, data_dir, str(tmp_path), seed=9)
    sizes = {stratum: (len(ids), min(len(ids), 20)) for stratum, ids in strata.items()}
    expected = [
        (*stratum, i + 1, n, n / k)
        for stratum, (n, k) in sizes.items()
        for i in range(k)
    ]
    assert_same_rows(sample_df.drop("event_id"), expected)
    assert all(
        id_ in strata[row.country, row.module_tag]
        for id_, row in index_by_key(sample_df, "event_id").items()
    )
    assert all(
        row.seed == 9
        for row in Store(spark, str(tmp_path)).read("review_sample").collect()
    )


def test_sampling_is_deterministic_per_seed_and_unbiased(spark):
    events_df = spark.range(4_000).selectExpr(
        "string(id div 4) as country", "'x' as module_tag", "string(id) event_id"
    )

    def sample_event_ids(df, seed):
        return {
            int(row.event_id)
            for row in sharing.stratified_sample(df, seed, draws=1).collect()
        }

    first_sample = sample_event_ids(events_df, 1)
    second_sample = sample_event_ids(events_df, 2)
    assert first_sample == sample_event_ids(events_df.repartition(5), 1)
    assert 190 < len(first_sample & second_sample) < 310
    assert all(
        190 < count < 310
        for count in Counter(event_id % 4 for event_id in first_sample).values()
    )


def key(identifier: str | None, secret: str = SECRET) -> str | None:
    if identifier is None:
        return None
    return hmac.digest(secret.encode(), identifier.encode(), "sha256")[:16].hex()


def test_export_pseudonymizes_ids_with_hmac_and_preserves_other_columns(
    spark, data_dir
):
    expected = [
        (
            e["event_id"],
            key(e["user_id"]),
            key(e["workspace_id"]),
            *map(e.get, sharing.EXPORTED_COLUMNS),
        )
        for e in run_plain_sql("enrich_events", data_dir)
    ]
    assert_same_rows(
        queries.pseudonymized_export(spark, data_dir, secret=SECRET), expected
    )


def test_long_secret_is_supported_and_not_exposed_in_query_plan(spark):
    export_df = sharing.pseudonymize(
        Models(make_raw_tables(spark, events=[event("e")])).enriched, SECRET * 5
    )
    assert export_df.first().user_key == key("u1", SECRET * 5)
    assert "0x" not in get_executed_plan(export_df)


def test_export_requires_secret(spark, empty_dir, monkeypatch):
    monkeypatch.delenv(sharing.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError):
        queries.pseudonymized_export(spark, empty_dir)
