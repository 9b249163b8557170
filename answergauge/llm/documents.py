"""Helpers for identifying corpus rows whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.operators.dedup import keep_first

# Sentinel that replaces a null id in comparisons, so that nulls sort last.
MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text()).alias("text")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key(docs: DataFrame) -> Column:
    """Return a digest of all columns. Rows with the same digest are identical and therefore interchangeable."""
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return digest(
        F.concat_ws("", F.to_json(F.struct(*other_cols)), F.sha2("text", 256))
    ).alias("row_key")


def apply_row_decisions(
    docs: DataFrame, decisions: DataFrame, copies_sql: str = "1"
) -> DataFrame:
    """Filter or replicate ``docs`` according to an operator's decisions, preserving all columns.

    Each row of ``decisions`` emits copies of the document with the same ``row_key``. ``copies_sql`` is a SQL
    expression over the decision's columns that gives the number of copies.
    """
    copy_counts = (
        decisions.groupBy("row_key")
        .agg(F.expr(f"sum({copies_sql}) as copies"))
        .where("copies > 0")
    )
    unique_docs = keep_first(
        docs.select(row_key(docs), F.struct("*").alias("row")),
        ["row_key"],
        [F.col("row_key")],
    )
    return (
        unique_docs.join(copy_counts, "row_key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
