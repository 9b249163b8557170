"""Run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``) and, for toxicity, ``labels.parquet``
(``doc_id``, ``toxic``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.llm import toxicity
from answergauge.llm.best_fit import read_packed, write_packed
from answergauge.llm.context_tree import score_texts
from answergauge.llm.hash_index import HashIndex
from answergauge.llm.jaccard import SimilarityJoin
from answergauge.llm.length_buckets import plan_batches
from answergauge.llm.mixing import plan_mix
from answergauge.llm.passages import remove_repeated_passages
from answergauge.llm.revisits import resolve_revisits
from answergauge.llm.tokens import load_tokenizer
from answergauge.llm.warc import read_archives
from answergauge.llm.weak_supervision import score_quality
from answergauge.scratch import new_scratch_path
from answergauge.sources.tables import table_path

# Source weights cycle through 5, 2 and 1. The mix is 1.5x the corpus size, with at most two copies per document.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on the labelled documents: the abuse categories first, then the overall label."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    sample = toxicity.sample_labelled_docs(
        read_documents(spark, data_dir), labels, ["toxic"]
    )
    return toxicity.train(
        toxicity.with_category_labels(sample, "toxic"),
        [*toxicity.ABUSE_KEYWORDS, "toxic"],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a context-tree model trained on 90% of the corpus."""
    return score_texts(
        read_documents(spark, data_dir),
        held_out=F.expr("crc32(string(doc_id)) % 10 = 0"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: reject short or mostly repetitive ones, and classify the rest by the rules' votes."""
    scored_df = score_quality(read_documents(spark, data_dir))
    return scored_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed",
        "is_good and not base_failed as kept",
        "quality_probability",
        "votes",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as packed training sequences to the new directory ``output`` and read them back."""
    output_dir = output or new_scratch_path(spark, "packed")
    write_packed(read_documents(spark, data_dir), output_dir, load_tokenizer())
    return read_packed(spark, output_dir)


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and pick the copy to keep. The index is stored in ``output``."""
    return (
        HashIndex(spark, output).insert(read_documents(spark, data_dir)).drop("row_key")
    )


def restored_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the not-modified revisits in a directory of WARC files to their original responses."""
    return resolve_revisits(read_archives(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity of their four-word shingles."""
    join = SimilarityJoin(read_documents(spark, data_dir), width=4, percent=85)
    return join.components().select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies and words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG).drop("row_key")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability for every abuse category and for overall toxicity."""
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to batches, using length buckets that minimize padding."""
    return plan_batches(read_documents(spark, data_dir), load_tokenizer())
