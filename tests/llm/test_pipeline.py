"""Test the corpus pipeline stage by stage and end to end. The texts and email address are synthetic."""

import pytest

import corpus_pipeline
from flatworth.llm.plans import standard_vocabulary
from flatworth.scaling.sizing import stored
from tests.llm.by_hand import tokenize
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import frame

EMAIL_ADDRESS = "some.one@mail.example.com"
BENCHMARK_ITEM = generate_text(900, 30)


def write_corpus(spark, data_dir, rows):
    labels = [
        (doc_id, int(text.islower()), 0)
        for doc_id, text in rows
        if doc_id in range(100, 160)
    ]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "CAST(NULL AS BIGINT) AS n_chars"
        ),
        "labels": frame(
            spark, {"doc_id": "bigint", "quality": "int", "toxic": "int"}, labels
        ),
        "benchmark": frame(
            spark,
            {"item_id": "bigint", "text": "string"},
            [(1, BENCHMARK_ITEM), (2, None)] * bool(rows),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n, 70).upper() if n % 4 == 0 else generate_text(n, 70))
        for n in range(100, 180)
    ]
    rows += [
        (200, f"{generate_text(101, 70)} more"),
        (201, f"{generate_text(201, 60)} {BENCHMARK_ITEM}"),
    ]
    rows += [(202, f"{generate_text(202, 60)} {EMAIL_ADDRESS}")]
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS + rows)
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [
        {1, 2, 3, 4, 5, 9, 10, *range(100, 180, 4)},
        {None, 6, 200},
        {201},
        set(),
    ]

    texts = {
        row.doc_id: row.text
        for row in docs.where("n_chars = length(text) AND kept = 'other'").collect()
    }
    assert (
        len(texts) == docs.count()
        and EMAIL_ADDRESS not in texts[202]
        and texts[101] == generate_text(101, 70)
    )
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    vocabulary_path = standard_vocabulary().path
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenize(vocabulary_path, text)) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("number", "n_rows"), [(1, 11), (2, len(EDGE_CASE_ROWS)), (3, len(EDGE_CASE_ROWS))]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, number, n_rows
):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs, write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    )
    assert (result_df.columns, len(result_df.collect())) == (docs.columns, n_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    placements = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert placements.columns[:2] == ["doc_id", "piece"] and placements.isEmpty()
