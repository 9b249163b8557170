"""Hot key detection and salted dimension joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it is among the most frequent in a sample and its estimated row count reaches MIN_HOT_KEY_ROWS.
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 32
MIN_HOT_KEY_ROWS = 10_000
NUM_SALTS = 512

# Hashes of key values. They only affect how a join is partitioned, never its result.
HotKeys = Sequence[int]


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], size: str | None = None
) -> HotKeys:
    """Return hashes of the most frequent values in ``columns``. ``df`` should be cheap to read, such as a scan.

    Sampling only selects the keys to salt; every row still takes part in the join. For
    pre-aggregated input, pass the name of the row count column as ``size`` to skip sampling.
    """
    key_hashes = F.explode(F.array(*map(F.hash, columns))).alias("key")
    if size:
        hot_keys_df = df.where(f"{size} >= {MIN_HOT_KEY_ROWS}").select(
            key_hashes, F.col(size).alias("count")
        )
        hot_keys_df = hot_keys_df.where("key <> hash(null)")
    else:
        counts_df = (
            df.select(*columns)
            .sample(SAMPLE_FRACTION, seed=0)
            .select(key_hashes)
            .groupBy("key")
            .count()
        )
        hot_keys_df = counts_df.where(f"count >= {MIN_HOT_KEY_ROWS * SAMPLE_FRACTION}")
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_lookup(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    row_id_col: str,
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Join a dimension, salting hot keys and null keys with a hash of ``row_id_col``.

    The dimension grows by at most ``MAX_HOT_KEYS * NUM_SALTS`` rows. No join hint is used: Spark
    broadcasts the dimension when it is small, and adaptive query execution handles any remaining skew.
    """
    is_hot_key = f"hash({key}) in ({', '.join(['hash(null)', *map(str, hot_keys)])})"
    salt = F.expr(f"if({is_hot_key}, pmod(hash({row_id_col}), {NUM_SALTS}), 0)")
    all_salts = F.expr(f"explode(sequence(0, if({is_hot_key}, {NUM_SALTS - 1}, 0)))")
    salted_df = df.withColumn("_salt", salt)
    replicated_dim_df = dim_df.withColumn("_salt", all_salts)
    return salted_df.join(replicated_dim_df, [key, "_salt"], how).drop("_salt")
