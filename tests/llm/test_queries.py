import duckdb
import pytest

from answergauge.llm import queries
from answergauge.llm.__main__ import main
from answergauge.plain_sql import SqlLibrary
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicate_groups", "passage_removals"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    cursor = connection.execute(SqlLibrary().statement(name))
    result = getattr(queries, name)(spark, medium_dir)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(result, cursor.fetchall())


def test_cli_saves_result_and_persists_index(spark, small_dir, tmp_path):
    main(
        [
            "exact_duplicates",
            "--data",
            small_dir,
            "--save",
            f"{tmp_path}/result",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == queries.read_documents(spark, small_dir).count()
    )
    assert list(tmp_path.glob("pages/*/page=1/*.parquet"))
