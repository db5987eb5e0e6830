"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

from __future__ import annotations

import corpus_pipeline
from shelfcast import filesystem
from shelfcast.frames import create_local_dataframe
from shelfcast.scratch import materialize, get_checkpoint_dir
from tests.builders import collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text, with_clashing_columns

ITEM = generate_text(25, 5001)


def write_tables(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def collect_doc_ids(docs):
    return [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]


def test_each_stage_removes_only_expected_documents(spark, three_languages, tmp_path):
    original = generate_text(300, 5002)
    edge_cases = [
        (1001, None),
        (1002, ""),
        (1003, "12 34"),
        (1004, "совсем другой язык"),
    ]
    edge_cases += [(1005, original), (1006, original), (1007, f"{original} more")]
    edge_cases += [
        (1008, f"{generate_text(3_000, 5003)} {ITEM}"),
        (None, generate_text(30, 5004)),
    ]
    edge_cases += [(1009, generate_text(30, 5005))] * 2
    edge_case_docs = create_local_dataframe(
        spark, [(*row, None) for row in edge_cases], DOCUMENT_SCHEMA
    )
    docs = with_clashing_columns(three_languages.union(edge_case_docs))
    data_dir = write_tables(spark, tmp_path, docs)
    columns = docs.columns
    ids_by_stage = [collect_doc_ids(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        ids_by_stage.append(collect_doc_ids(docs))

    removed = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed[:3] == [{1001, 1002, 1003, 1004}, {1006, 1007}, {1008}]
    assert removed[3] and len(ids_by_stage[4]) > len(set(ids_by_stage[4])) + 1
    assert sorted(ids_by_stage[5], key=str) == sorted(ids_by_stage[4], key=str)
    assert docs.select("shard").distinct().count() == 16


def test_empty_corpus_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, no_docs, tmp_path
):
    existing_checkpoints = filesystem.list_directory(spark, get_checkpoint_dir(spark))
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_docs))
    assert result.columns == [*no_docs.columns, "shard", "slot"] and result.isEmpty()
    assert (
        len(
            filesystem.list_directory(spark, get_checkpoint_dir(spark))
            - existing_checkpoints
        )
        == 1
    )
