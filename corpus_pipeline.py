"""Build training batches from a raw corpus: toxicity filtering, exact and near deduplication, mixing, batching.

Every stage takes a session, the previous stage's output, and the data directory. All but the last preserve
their input columns. Null and blank texts count as duplicates of each other, so only one is kept; identical
rows are deduplicated; ids may be null; an empty corpus produces an empty batch plan.
"""

from pyspark.sql import DataFrame, SparkSession

from answergauge.llm.hash_index import drop_exact_duplicates
from answergauge.llm.jaccard import drop_near_duplicates
from answergauge.llm.length_buckets import plan_batches
from answergauge.llm.mixing import mix_sources
from answergauge.llm.queries import MIX_CONFIG, read_documents, toxicity_model
from answergauge.llm.tables import materialize
from answergauge.llm.tokens import load_tokenizer
from answergauge.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two identical rows."""
    return mix_sources(docs, **MIX_CONFIG)


def batch(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token chunk to a length bucket and a batch."""
    return plan_batches(docs, load_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", batch),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
