"""Run data quality checks: list the violations of one check, or count violations across all checks."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.operators.joins import find_orphan_groups, find_orphans
from answergauge.operators.skew import HotKeys
from answergauge.plans.marts import MARTS
from answergauge.plans.models import Models
from answergauge.plans.staging import stage_workspaces
from answergauge.plans.tallies import COPIES_COLUMN
from answergauge.quality.rules import Rule, all_rules
from answergauge.session import run_in_parallel
from answergauge.settings import AcceptedValues
from answergauge.sources.tables import Tables

# Weighted events are exploded in chunks of at most this many rows to spread the work across tasks.
COPIES_PER_PART = 10_000


class CheckResult(NamedTuple):
    """The result of one check. ``status`` is ``pass`` if there are no violations, otherwise the severity."""

    check_name: str
    target: str
    severity: str
    violation_count: int
    status: str


def get_session_rules() -> tuple[Rule, ...]:
    """Return all rules, configured with the active session's accepted values."""
    return all_rules(AcceptedValues.of(SparkSession.active()))


def find_violations(check: str, models: Tables, hot_keys: HotKeys = ()) -> DataFrame:
    """Return the rows that violate a check (empty if it passes). ``hot_keys`` are skewed parent keys."""
    return union_by_name(
        _find_rule_violations(rule, models, hot_keys)
        for rule in get_session_rules()
        if rule.check == check
    )


def run_checks(
    models: Tables, rules: Sequence[Rule] | None = None
) -> list[CheckResult]:
    """Count the violations of every check. A failing check never stops the others.

    Models are scanned in parallel, each once for all its rules. Only referential integrity and uniqueness
    rules need a separate scan, limited to the key columns. To reduce scans, ``models`` may provide
    ``<model>_suspects`` (candidate violations) or ``<model>_with_copies`` (weighted rows shared with another model).
    """
    rules = get_session_rules() if rules is None else rules

    def resolve_model(rule: Rule, suffix: str) -> DataFrame:
        name = f"{rule.model}_{suffix}"
        return models[name if name in models else rule.model]

    by_model = defaultdict(list)
    by_key = defaultdict(dict)
    scans = []
    for rule in rules:
        if rule.parent:
            scans.append(
                partial(
                    _count_orphans,
                    rule,
                    _count_candidates_per_key(rule, models),
                    models[rule.parent[0]],
                )
            )
        elif rule.min_rows > 1 and rule.model not in MARTS:
            by_key[resolve_model(rule, "with_copies"), rule.where, rule.per][rule] = (
                _row_count_sql(models[rule.model])
            )
        else:
            by_model[resolve_model(rule, "suspects")].append(rule)
    scans += [
        partial(_count_duplicates, model.where(predicate), keys, sizes)
        for (model, predicate, keys), sizes in by_key.items()
    ]
    if by_model:
        scans.append(partial(_count_in_one_scan, by_model))
    counts_by_rule = sum(run_in_parallel(*scans), Counter())

    counts_by_check = defaultdict(int)
    for rule in rules:
        counts_by_check[rule.check, rule.target, rule.severity] += counts_by_rule[rule]
    return [
        CheckResult(check, target, severity, count, severity if count else "pass")
        for (check, target, severity), count in counts_by_check.items()
    ]


def check_models(
    models: Models, rules: Sequence[Rule] | None = None
) -> list[CheckResult]:
    """Run the checks on a build, sharing one scan for all row-level rules on staged and enriched events."""
    rules = get_session_rules() if rules is None else rules
    event_rules = [
        rule for rule in rules if rule.model in ("stage_events", "enrich_events")
    ]
    row_rules = [rule for rule in event_rules if not rule.parent and rule.min_rows <= 1]
    condition = " or ".join(f"({rule.where})" for rule in row_rules) or "false"
    identifiers = {
        name.lower()
        for rule in row_rules
        for name in re.findall(r"\w+", " ".join([rule.where, *rule.per]))
    }
    return run_checks(models.with_suspects(condition, identifiers), rules)


def check_stored(models: Tables, raw: Tables) -> list[CheckResult]:
    """Run every check on the eight stored models. Only the two source-level warnings read ``raw``.

    Stored models may be out of sync, so each enriched event's user is looked up instead of relying on its flag.
    """
    tables = {
        **models,
        "raw_events": raw["events"],
        "raw_feedback": raw["feedback"],
        "source_workspaces": stage_workspaces(raw["workspaces"]),
        "known_events": models["stage_events"],
        "event_timing": models["enrich_events"],
    }
    overrides = {"where": "user_id is not null", "parent": ("stage_users", "user_id")}
    rules = [
        replace(rule, **overrides) if rule.check == "check_relationships" else rule
        for rule in get_session_rules()
    ]
    return run_checks(tables, rules)


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = "check_name string, target string, severity string, violation_count bigint, status string"
    return create_small_dataframe(spark, results, schema)


def _find_rule_violations(rule: Rule, models: Tables, hot_keys: HotKeys) -> DataFrame:
    rows = models[rule.model].where(rule.where)
    if rule.parent:
        parent, key = rule.parent
        rows = find_orphans(rows, models[parent], key, hot_keys)
    if rule.per:
        rows = _group_sizes(rows, *rule.per).where(f"row_count >= {rule.min_rows}")
    elif COPIES_COLUMN in rows.columns:
        chunks = rows.selectExpr(
            "*",
            f"explode(sequence(0, {COPIES_COLUMN} - 1, {COPIES_PER_PART})) as earlier_copies",
        )
        chunk_size = f"least({COPIES_COLUMN} - earlier_copies, {COPIES_PER_PART})"
        rows = chunks.hint("rebalance").selectExpr(
            "*", f"explode(sequence(1, {chunk_size}))"
        )
    return rows.selectExpr(*rule.shows)


def _count_in_one_scan(by_model: Mapping[DataFrame, Sequence[Rule]]) -> Counter[Rule]:
    """Count violations for all rules and models in one aggregation by emitting each row once per matching rule."""
    rules = [rule for model_rules in by_model.values() for rule in model_rules]
    keys = [f"key_{index}" for index in range(max(len(rule.per) for rule in rules))]

    def build_case_sql(expressions: Mapping[Rule, str]) -> str:
        cases = " ".join(
            f"when {rules.index(rule)} then {sql}" for rule, sql in expressions.items()
        )
        return f"case rule_no {cases} end"

    def select_candidates(model: DataFrame, model_rules: Sequence[Rule]) -> DataFrame:
        matches_sql = ", ".join(
            f"if({rule.where}, {rules.index(rule)}, null)" for rule in model_rules
        )
        rows = model.selectExpr("*", f"explode(array({matches_sql})) as rule_no").where(
            "rule_no is not null"
        )
        key_exprs = [
            build_case_sql(
                {
                    rule: f"string({rule.per[index] if index < len(rule.per) else 'null'})"
                    for rule in model_rules
                }
            )
            for index in range(len(keys))
        ]
        weight = COPIES_COLUMN if COPIES_COLUMN in model.columns else "1L"
        return rows.selectExpr("rule_no", *key_exprs, weight).toDF(
            "rule_no", *keys, COPIES_COLUMN
        )

    groups = _group_sizes(
        union_by_name(select_candidates(*item) for item in by_model.items()),
        "rule_no",
        *keys,
    )
    count_sql = build_case_sql(
        {
            rule: f"int(row_count >= {rule.min_rows})" if rule.per else "row_count"
            for rule in rules
        }
    )
    counts = groups.groupBy("rule_no").agg(F.expr(f"sum({count_sql})"))
    return Counter({rules[rule_no]: count for rule_no, count in counts.collect()})


def _count_duplicates(
    rows: DataFrame, keys: Sequence[str], sizes: Mapping[Rule, str]
) -> Counter[Rule]:
    """Count duplicate keys using each rule's group size SQL. Grouping directly on a bucket key avoids a shuffle."""
    duplicate_flags = [
        F.expr(f"{size} >= {rule.min_rows} as repeated_{i}")
        for i, (rule, size) in enumerate(sizes.items())
    ]
    groups = rows.groupBy(*map(F.expr, keys)).agg(*duplicate_flags)
    counts = groups.selectExpr(
        *[f"count_if(repeated_{i})" for i in range(len(sizes))]
    ).first()
    return Counter(dict(zip(sizes, counts)))


def _count_candidates_per_key(rule: Rule, models: Tables) -> DataFrame:
    """Count rows per foreign key, reusing ``<model>_per_<key>`` if possible, as it covers all potential orphans."""
    _, key = rule.parent
    if (counts_table := f"{rule.model}_per_{key}") in models and rule.where in (
        "true",
        f"{key} is not null",
    ):
        return models[counts_table].where(rule.where)
    return _group_sizes(models[rule.model].where(rule.where), key)


def _count_orphans(
    rule: Rule, suspects: DataFrame, parents: DataFrame
) -> Counter[Rule]:
    """Count rows with no matching parent. ``suspects`` is pre-aggregated, so each key is joined only once."""
    unmatched = find_orphan_groups(suspects, parents, rule.parent[1])
    return Counter(
        {rule: unmatched.selectExpr("coalesce(sum(row_count), 0)").first()[0]}
    )


def _group_sizes(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*map(F.expr, keys)).agg(
        F.expr(f"{_row_count_sql(rows)} as row_count")
    )


def _row_count_sql(rows: DataFrame) -> str:
    return f"sum({COPIES_COLUMN})" if COPIES_COLUMN in rows.columns else "count(*)"
