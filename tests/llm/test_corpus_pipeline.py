"""The corpus pipeline and the table-level jobs on small, odd and empty tables."""

import pytest

import corpus_pipeline
from ordertide.llm import compression_quality, contamination, language_score, near_duplicates, packing, page_text, quality_rules, token_counts, token_shards, warc
from support import data_dir

JOBS = [
    token_shards.token_id_index, token_counts.document_token_counts, warc.archived_pages, page_text.page_texts, quality_rules.rule_verdicts,
    near_duplicates.document_classes, packing.packed_documents, language_score.document_scores, compression_quality.document_quality, contamination.benchmark_matches,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_odd_tables_give_a_row_for_each_input_row(spark, job):
    folder, found = data_dir("odd"), job(spark, data_dir("odd"))
    rows = found.count()
    key = found.columns[0]
    if job is packing.packed_documents:
        assert found.filter("start = 0").count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    elif job is not contamination.benchmark_matches:
        assert rows == spark.read.parquet(f"{folder}/{'pages' if key == 'page_id' else 'documents'}.parquet").count()


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_leaves_rows_out_and_keeps_the_columns(spark, tmp_path, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir(folder))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir(folder))
    assert packed.filter("start = 0").count() == docs.count()
