"""Row- and column-level diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from answergauge.definitions import TOLERANCE
from answergauge.operators.joins import join_null_safe

DIFFERENCE_SCHEMA = (
    "struct<column_name: string, kind: string, actual_number: double, expected_number: double,"
    " actual_text: string, expected_text: string>"
)


def differences(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per difference, with the keys and the ``DIFFERENCE_SCHEMA`` fields. The join is null-safe.

    An unmatched row is a ``missing_row`` or an ``extra_row``. In matched rows, each of ``columns``
    can be a ``null_mismatch`` or a ``value_mismatch``. Numbers may differ by ``tolerance``, which is
    absolute up to a magnitude of 1 and relative above it. Other types are compared as strings.
    """
    joined = join_null_safe(
        actual.select(*keys, F.struct(*columns).alias("actual")),
        expected.select(*keys, F.struct(*columns).alias("expected")),
        keys,
        "full",
    )
    schema = actual.schema
    diff_exprs = [
        "null, case when actual is null then 'missing_row' when expected is null then 'extra_row' end,"
        " null, null, null, null",
        *[
            _column_diff_sql(
                name, isinstance(schema[name].dataType, NumericType), tolerance
            )
            for name in columns
        ],
    ]
    structs = ", ".join(
        f"cast(struct({fields}) as {DIFFERENCE_SCHEMA})" for fields in diff_exprs
    )
    return (
        joined.where("not actual <=> expected")
        .selectExpr(*keys, f"inline(array({structs}))")
        .where("kind is not null")
    )


def _column_diff_sql(name: str, is_numeric: bool, tolerance: float) -> str:
    """Build the SQL for one column's ``DIFFERENCE_SCHEMA`` fields. ``kind`` is null if the values match."""
    cast_type = "double" if is_numeric else "string"
    a, b = (f"cast({side}.{name} as {cast_type})" for side in ("actual", "expected"))
    if is_numeric:
        mismatch_condition = (
            f"abs({a} - {b}) > {tolerance}D * greatest(abs({a}), abs({b}), 1)"
        )
        values = f"{a}, {b}, null, null"
    else:
        mismatch_condition = f"{a} <> {b}"
        values = f"null, null, {a}, {b}"
    kind = f"""case
        when actual is null or expected is null then null
        when ({a} is null) <> ({b} is null) then 'null_mismatch'
        when {mismatch_condition} then 'value_mismatch'
    end"""
    return f"'{name}', {kind}, {values}"
