"""Read and write receipts: nested JSON documents that record a run's metrics for later comparison.

In Spark, a receipt is a flat table. Its leading string columns form the metric path, and the value
is in ``number_value`` or ``text_value``. The document has a list of entries under each section::

    {
      "raw_rows": [
        {"section": "raw_rows", "metric": "events", "value": 2040},
        {"section": "raw_rows", "metric": "users", "value": 120}
      ]
    }

Labels are arbitrary strings from the data, so they are stored as values, never keys. Each entry is
one line with its full path, which makes large receipts splittable and text diffs self-contained.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from answergauge.errors import MissingTableError
from answergauge.sources import files

VALUE_COLUMNS = ("number_value", "text_value")

_BOOLEAN_LITERALS = {"true": True, "false": False}
_STRUCTURE_LINE = r'^(?:[{}]?|  \],?|  ".*": \[)$'
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def path_columns(receipt: DataFrame) -> list[str]:
    """Return the columns that identify a metric, outermost level first."""
    return [column for column in receipt.columns if column not in VALUE_COLUMNS]


def write_receipt(receipt: DataFrame, path: str) -> None:
    """Write a receipt, overwriting any existing file. Identical metrics produce byte-identical output.

    Rows are sorted in Spark and streamed to the file one partition at a time.
    """
    levels = path_columns(receipt)
    rows = receipt.select(*levels, *VALUE_COLUMNS).orderBy(*levels).toLocalIterator()
    files.write_text(
        receipt.sparkSession, path, _iter_json_chunks(rows, levels), replace=True
    )


def read_receipt(spark: SparkSession, path: str, levels: Sequence[str]) -> DataFrame:
    """Read a receipt into a flat table, using ``levels`` as the path column names."""
    if not files.exists(spark, path):
        raise MissingTableError(f"there is no receipt at {path}")
    schema = ", ".join(f"{name} string" for name in (*levels, "value"))
    lines = spark.read.text(path).where(~F.col("value").rlike(_STRUCTURE_LINE))
    entries = lines.select(
        F.from_json("value", schema, _STRICT_READ_OPTIONS).alias("entry"),
        F.right("value", F.lit(3)).rlike(r'"\},?$').alias("is_quoted"),
    )
    is_text = "is_quoted or entry.value in ('true', 'false')"
    return entries.selectExpr(
        *[f"entry.{level} as {level}" for level in levels],
        f"if({is_text}, null, double(entry.value)) as number_value",
        f"if({is_text}, entry.value, null) as text_value",
    )


def _iter_json_chunks(rows: Iterable[Row], levels: Sequence[str]) -> Iterator[str]:
    yield "{"
    for section_index, (section, section_rows) in enumerate(
        groupby(rows, itemgetter(0))
    ):
        yield f"{',' if section_index else ''}\n  {json.dumps(str(section))}: ["
        for entry_index, (*path, number, text) in enumerate(section_rows):
            entry = dict(zip(levels, path), value=_to_json_value(number, text))
            yield f"{',' if entry_index else ''}\n    {json.dumps(entry, ensure_ascii=False)}"
        yield "\n  ]"
    yield "\n}\n"


def _to_json_value(number: float | None, text: str | None) -> float | str | bool | None:
    if number is not None:
        return int(number) if number.is_integer() else number
    return _BOOLEAN_LITERALS.get(text, text)
