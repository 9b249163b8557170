"""Quarantine incoming records with defects that would block a build or shift the reporting window.

Warning-level defects, such as a negative latency, never cause a record to be quarantined.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.operators.skew import find_hot_keys, salted_lookup
from answergauge.plans.deliveries import IS_FUTURE_DATED
from answergauge.plans.staging import clean_country, clean_module
from answergauge.session import run_in_parallel
from answergauge.settings import AcceptedValues
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables


class QuarantineRule(NamedTuple):
    """A rule name, its violation condition, and an optional column whose value is reported to Engineering."""

    rule: str
    is_broken: Column
    shown_column: str | None = None


def quarantine_deliveries(raw: Tables, incoming: Tables, store: Store) -> DataFrame:
    """Publish ``accepted_*`` and ``quarantined_*`` tables for each source and return the rule violations."""
    labels = AcceptedValues.of(store.spark)

    def get_known_users() -> DataFrame:
        return union_by_name([raw["users"], incoming["users"]])

    run_in_parallel(
        *[
            partial(sort_out, source, incoming[source], get_known_users, labels, store)
            for source in SOURCES
        ]
    )
    store.publish()
    return union_by_name(
        store.read(f"quarantined_{source}").selectExpr(
            f"'{source}' as source_name", "delivery_id", "inline(broken_rules)"
        )
        for source in SOURCES
    )


def _build_quarantine_rules(
    source: str, labels: AcceptedValues
) -> list[QuarantineRule]:
    if source == "events":
        return [
            QuarantineRule("null_event_id", F.isnull("event_id")),
            QuarantineRule("null_user_id", F.isnull("user_id")),
            QuarantineRule(
                "unknown_user",
                F.expr("user_id is not null and has_user is null"),
                "user_id",
            ),
            QuarantineRule("null_module", F.isnull("module_tag")),
            QuarantineRule(
                "unknown_module", ~clean_module().isin(*labels.modules), "module_tag"
            ),
            QuarantineRule("future_event", F.expr(IS_FUTURE_DATED)),
        ]
    if source == "feedback":
        return [
            QuarantineRule("null_feedback_id", F.isnull("feedback_id")),
            QuarantineRule("null_event_id", F.isnull("event_id")),
        ]
    if source == "users":
        return [QuarantineRule("null_workspace_id", F.isnull("workspace_id"))]
    return [
        QuarantineRule(
            "unknown_country", ~clean_country().isin(*labels.countries), "country"
        )
    ]


def sort_out(
    source: str,
    deliveries: DataFrame,
    known_users: Callable[[], DataFrame],
    labels: AcceptedValues,
    store: Store,
) -> None:
    """Validate a source's incoming records and write them to ``accepted_*`` or ``quarantined_*`` (with ``broken_rules``).

    Both tables are written in one pass, so each record lands in exactly one. Only events need ``known_users``.
    """
    columns = deliveries.columns
    if source == "events":
        user_lookup = (
            known_users()
            .select("user_id")
            .distinct()
            .selectExpr("*", "true as has_user")
        )
        deliveries = salted_lookup(
            deliveries,
            user_lookup,
            "user_id",
            "delivery_id",
            find_hot_keys(deliveries, ["user_id"]),
        )

    violations = [
        F.when(
            condition,
            F.expr(
                f"struct('{rule}' as rule, string({value_column or 'null'}) as raw_value)"
            ),
        )
        for rule, condition, value_column in _build_quarantine_rules(source, labels)
    ]
    accepted_table = f"accepted_{source}"
    quarantined_table = f"quarantined_{source}"
    classified = deliveries.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).selectExpr(
        *columns,
        "broken_rules",
        f"if(size(broken_rules) = 0, '{accepted_table}', '{quarantined_table}') as table",
    )
    store.write_split(
        source,
        classified,
        {accepted_table: columns, quarantined_table: [*columns, "broken_rules"]},
    )
