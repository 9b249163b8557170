"""Event-level data for use outside the data team: a review sample and a pseudonymized export."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answergauge.errors import ConfigurationError
from answergauge.frames import create_small_dataframe
from answergauge.operators.joins import join_null_safe

STRATUM_COLUMNS = ("country", "module_tag")
SAMPLES_PER_STRATUM = 20

SECRET_ENV_VAR = "ANSWERGAUGE_PSEUDONYM_SECRET"
# 128 bits: the probability of a collision among a trillion ids is about 1e-15.
PSEUDONYM_HEX_DIGITS = 32
EXPORTED_COLUMNS = (
    "event_date",
    "module_tag",
    "country",
    "plan",
    "response_latency_ms",
    "valid_feedback_count",
    "positive_feedback_count",
    "critical_issue_count",
)

# Block size of SHA-256 and the inner and outer padding bytes of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def stratified_sample(
    events: DataFrame, seed: int, draws: int = SAMPLES_PER_STRATUM
) -> DataFrame:
    """Sample up to ``draws`` events per country and module, with their sampling weights.

    Selects the events with the smallest seeded id hash, so the result is independent of input order.
    Spark applies the per-stratum limit within each partition before the shuffle.
    """
    population = events.where("event_id is not null").select(
        *STRATUM_COLUMNS, "event_id"
    )
    window = Window.partitionBy(*STRATUM_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), "event_id"), "event_id"
    )
    sampled = population.withColumn("draw_no", F.row_number().over(window)).where(
        f"draw_no <= {draws}"
    )
    stratum_counts = population.groupBy(*STRATUM_COLUMNS).agg(
        F.expr("count(*) as stratum_event_count")
    )
    return join_null_safe(sampled, stratum_counts, STRATUM_COLUMNS, "inner").selectExpr(
        *STRATUM_COLUMNS,
        "draw_no",
        "event_id",
        "stratum_event_count",
        f"stratum_event_count / least(stratum_event_count, {draws}) as sample_weight",
    )


def pseudonymize(events: DataFrame, secret: str) -> DataFrame:
    """Return events with user and workspace ids replaced by keyed hashes (HMAC-SHA-256)."""
    inner_key, outer_key = _padded_keys(events.sparkSession, secret)

    def hmac_column(column: str) -> Column:
        digest = F.unhex(F.sha2(F.concat(inner_key, F.col(column).cast("binary")), 256))
        return F.sha2(F.concat(outer_key, digest), 256).substr(1, PSEUDONYM_HEX_DIGITS)

    return events.select(
        "event_id",
        hmac_column("user_id").alias("user_key"),
        hmac_column("workspace_id").alias("workspace_key"),
        *EXPORTED_COLUMNS,
    )


def read_secret_from_env() -> str:
    """Read the pseudonymization secret. There is no default because a known secret offers no protection."""
    secret = os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ConfigurationError(
            f"pass a secret for the pseudonyms, or set {SECRET_ENV_VAR}"
        )
    return secret


def _padded_keys(spark: SparkSession, secret: str) -> list[Column]:
    """Return the inner and outer HMAC keys as scalar subqueries. Literals would leak into query plans and event logs."""
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    block = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    padded_keys = [bytes(byte ^ pad for byte in block) for pad in _HMAC_PADS]
    keys_df = create_small_dataframe(
        spark, [padded_keys], "inner_key binary, outer_key binary"
    )
    return [keys_df.select(name).scalar() for name in keys_df.columns]
