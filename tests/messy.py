"""Synthetic input tables with a wide range of frequent data quality issues."""

import random
from datetime import datetime

from tests.support import days_after_monday, delivered

NBSP = "\N{NO-BREAK SPACE}"
MAX_LONG = 2**63 - 1

MODULES = [
    "civile",
    " Civil ",
    f"PENALE{NBSP}",
    "penale",
    "lavoro",
    "lavoro\t",
    "",
    "ÉTAT",
    "\\N",
    None,
]
REASONS = [
    "wrong_answer",
    " Hallucination",
    "hallucination",
    "slow",
    NBSP,
    "",
    "odd",
    "<null>",
    None,
    None,
]
LATENCIES = [-1, 0, 5000, 5001, 900_000, 2**33, MAX_LONG, None]
COMMENTS = [
    "wrong deadline quoted",
    "Far too SLOW today",
    "遅すぎる",
    "🙂",
    " ",
    "",
    None,
    None,
]
# A time in New York's DST gap, week and period boundaries, and a sentinel for "unknown".
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    days_after_monday(-49),
    days_after_monday(-21),
    datetime(2025, 3, 2, 23, 59, 59, 999_999),
    datetime.min,
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate raw and incoming tables. Low-cardinality IDs and timestamps produce many record versions and ties."""
    rng = random.Random(seed)

    def sample_id(prefix: str, cardinality: int) -> str | None:
        return rng.choices(
            [f"{prefix}{rng.randrange(cardinality)}", f"{prefix}0", "", None],
            [30, 6, 1, 2],
        )[0]

    def sample_timestamp(end_day: int) -> datetime | None:
        regular_timestamp = days_after_monday(
            rng.randrange(-75, end_day) + rng.choice([0, 0.5])
        )
        return rng.choices(
            [regular_timestamp, rng.choice(EDGE_CASE_TIMESTAMPS), None], [12, 3, 1]
        )[0]

    def generate_event(end_day: int) -> dict:
        return {
            "event_id": sample_id("e", 900),
            "user_id": sample_id("u", 24),
            "workspace_id": sample_id("w", 11),
            "module_tag": rng.choice(MODULES),
            "response_latency_ms": rng.choice([rng.randrange(9000)] * 20 + LATENCIES),
            "response_tokens": rng.choice(
                [rng.randrange(2000), 300, -5, MAX_LONG, None]
            ),
            "retrieved_chunks": rng.choice([0, 1, 5, 5, 8, -1, MAX_LONG, None]),
            "is_cached": rng.choice([True, False, False, None]),
            "created_at": sample_timestamp(end_day),
        }

    def generate_feedback(end_day: int) -> dict:
        return {
            "feedback_id": sample_id("f", 700),
            "event_id": sample_id("e", 950),
            "user_id": sample_id("u", 3),
            "thumbs": rng.choice([1, 1, 1, -1, -1, 0, 10, -2, None]),
            "reason_tag": rng.choice(REASONS),
            "free_text": rng.choice(COMMENTS),
            "created_at": rng.choice([sample_timestamp(end_day), days_after_monday(0)]),
        }

    def generate_user(index: int) -> dict:
        return {
            "user_id": f"u{index}",
            "workspace_id": sample_id("w", 11),
            "role": rng.choice(["Partner", " trainee", " ", None]),
            "created_at": sample_timestamp(-30),
            "is_deleted": rng.choice([True, False, None]),
        }

    def generate_workspace(index: int) -> dict:
        signup_time = sample_timestamp(-30)
        return {
            "workspace_id": f"w{index}",
            "country": rng.choice(["IT", "it ", "DE", "fr", NBSP, "\t", None]),
            "plan": rng.choice(["free", "Pro", "pro", " enterprise", "", None]),
            "firm_size_bucket": rng.choice(["1-5", "100+ ", None]),
            "signup_date": signup_time and signup_time.date(),
        }

    def add_delivery_metadata(records: list[dict]) -> list[dict]:
        return [
            delivered(delivery_id, rng.choice([3, 3.5, 8, 9.25]), record)
            for delivery_id, record in enumerate(records)
        ]

    events = [generate_event(3) for _ in range(1500)]
    feedback = [generate_feedback(3) for _ in range(900)]
    return {
        "raw_events": events + events[:40],
        "raw_feedback": feedback + feedback[:20],
        "raw_users": [generate_user(index) for index in range(20)],
        "raw_workspaces": [generate_workspace(index) for index in (*range(9), 50)],
        "incoming_events": add_delivery_metadata(
            [generate_event(20) for _ in range(300)] + events[30:60]
        ),
        "incoming_feedback": add_delivery_metadata(
            [generate_feedback(9) for _ in range(200)] + feedback[10:30]
        ),
        "incoming_users": add_delivery_metadata(
            [generate_user(rng.choice([0, rng.randrange(22)])) for _ in range(20)]
        ),
        "incoming_workspaces": add_delivery_metadata(
            [generate_workspace(rng.choice([0, rng.randrange(10)])) for _ in range(12)]
        ),
    }
