"""Readers for the input tables in a data directory, where each table is stored as ``<name>.parquet``."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from answergauge.errors import MissingColumnError
from answergauge.sources.schemas import SOURCES, TABLE_COLUMNS

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of tables loaded on first access, so a job requires only the tables it reads."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]):
        self._openers = {name: cache(loader) for name, loader in loaders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._openers[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._openers

    def __iter__(self) -> Iterator[str]:
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)


def lazy_source_tables(load_source: Callable[[str], DataFrame]) -> Tables:
    """Return the four source tables by name, each loaded on first access."""
    return LazyTables({source: partial(load_source, source) for source in SOURCES})


def read_snapshot(spark: SparkSession, data_dir: str) -> Tables:
    """Read the ``raw_*`` tables, which hold one snapshot of each source."""
    return lazy_source_tables(
        lambda source: read_table(spark, data_dir, f"raw_{source}")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> Tables:
    """Read the ``incoming_*`` tables, which hold the records that arrived after the snapshot."""
    return lazy_source_tables(
        lambda source: read_table(spark, data_dir, f"incoming_{source}")
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema. Raise ``MissingColumnError`` if a column is missing."""
    column_types = TABLE_COLUMNS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [column for column in column_types if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{name} lacks the declared columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *[f"cast({c} as {data_type}) as {c}" for c, data_type in column_types.items()]
    )


def snapshot_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes when any snapshot file changes. Only file metadata is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    snapshot_files = reader.load(
        [table_path(data_dir, f"raw_{source}") for source in SOURCES]
    )
    digest_expr = "count(*) || ':' || bit_xor(xxhash64(path, length, modificationTime))"
    return snapshot_files.selectExpr(digest_expr).collect()[0][0]
