from collections import Counter

import corpus_pipeline
from answergauge.frames import create_small_dataframe
from answergauge.llm.tables import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    clean_rows = [
        (id_, make_random_text(id_, 200), f"source{id_ % 3}") for id_ in range(10, 70)
    ]
    injected_rows = [
        # Synthetic toxic text.
        (100, f"{make_random_text(100, 80)} stupid idiot, worthless trash", "source0"),
        (101, clean_rows[0][1], "source1"),
        (102, replace_random_words(clean_rows[1][1], 0, 2), None),
    ]
    docs = documents(
        spark, [*clean_rows, *injected_rows, *make_edge_case_rows(long_words=20_000)]
    )
    columns = docs.columns
    id_counts = {"input": Counter(row.doc_id for row in docs.collect())}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, medium_dir))
        doc_level_df = docs.where("doc_offset = 0") if name == "packing" else docs
        id_counts[name] = Counter(row.doc_id for row in doc_level_df.collect())

    assert id_counts["input"] - id_counts["toxicity"] == {100: 1}
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == {
        101: 1,
        9001: 1,
        9002: 1,
        9007: 2,
        None: 2,
    }
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {
        102: 1,
        9005: 1,
        9009: 1,
    }
    assert (
        set(id_counts["mixing"].values()) == {1, 2}
        and id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
