import pytest

import corpus_pipeline
from claimsift.sources.tables import load_table

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_drops_injected_document_and_keeps_most_rows(
    spark, data_dir, duck, table, tmp_path
):
    ((original_id, original_text),) = duck.sql(
        "SELECT min(doc_id), text FROM documents JOIN labels USING (doc_id)"
        " WHERE quality = 1 GROUP BY text ORDER BY length(text) DESC LIMIT 1"
    ).fetchall()
    ((benchmark_text,),) = duck.sql(
        "SELECT max_by(text, length(text)) FROM benchmark"
    ).fetchall()
    # One synthetic document for each filter to drop, in stage order.
    texts = [
        "12 34 56",
        "THE!! AND!! OF!! " * 50,
        f"{original_text} Thend.",
        benchmark_text,
    ]
    docs_df = load_table(spark, data_dir, "documents")
    injected_rows = [
        (10**9 + n, text, "en", "made up", len(text)) for n, text in enumerate(texts)
    ]
    input_df = docs_df.union(table(docs_df.schema.toDDL(), injected_rows))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{data_dir}/{name}")

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    before = set(input_df.collect())
    for name, injected_row in zip(STAGE_NAMES, injected_rows):
        after = set(spark.read.parquet(str(tmp_path / "out" / name)).collect())
        assert (
            after < before
            and injected_row in before - after
            and len(after) > 0.8 * len(before)
        )
        before = after
    assert {row[:5] for row in encoded} == before
    assert any(
        row.doc_id <= original_id and row.text == original_text for row in encoded
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_resume_reruns_only_incomplete_stages(spark, data_dir, docs_of, tmp_path):
    for name in STAGE_NAMES:
        docs_of([name]).write.parquet(str(tmp_path / name))
    (tmp_path / STAGE_NAMES[-1] / "_SUCCESS").unlink()
    (row,) = corpus_pipeline.run(spark, data_dir, str(tmp_path), resume=True).collect()
    assert row.text == STAGE_NAMES[-2] and row.n_tokens > 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_handles_edge_case_rows(spark, data_dir, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, data_dir)
    assert result_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    expected = {
        "language_id": [6, 6],
        "quality_classifier": [6, 6],
        "simhash_near_dedup": [1, 6],
    }.get(name, [1, 2, 3, 6, 6])
    assert (
        sorted(row.doc_id for row in result_df.collect() if row.doc_id in (1, 2, 3, 6))
        == expected
    )
    assert stage(spark, odd_docs.limit(0), data_dir).isEmpty()
