"""Run one corpus operator over a data folder: ``python -m answergauge.llm NAME --data DATA --save RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from answergauge.llm import queries
from answergauge.session import get_spark

QUERIES = (
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.passage_removals,
    queries.source_mix,
    queries.length_bucketed_batches,
    queries.packed_sequences,
    queries.restored_revisits,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named operator and write its result."""
    parser = argparse.ArgumentParser(prog="answergauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="folder with the input")
        subparser.add_argument(
            "--save", required=True, help="new folder for the result as Parquet"
        )
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", help="folder for the files that the operator keeps"
            )
    options = vars(parser.parse_args(argv))
    query, data_dir, save_dir = (
        options.pop(name) for name in ("query", "data", "save")
    )
    query(spark or get_spark(), data_dir, **options).write.parquet(save_dir)


if __name__ == "__main__":
    main()
