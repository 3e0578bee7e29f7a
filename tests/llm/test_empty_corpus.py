"""Every corpus job gives a table without rows, in its usual columns, for tables without rows."""

import pytest

import corpus_pipeline
from shelfwise.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [jobs.document_languages, jobs.document_secrets, jobs.document_quality, jobs.document_likelihood,
        jobs.embedding_links, jobs.document_pseudonyms, jobs.document_pieces, jobs.document_contamination,
        jobs.document_near_duplicates, jobs.document_repeats, jobs.benchmark_search, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, columns in TABLES.items():
        spark.createDataFrame([], columns).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(spark, empty, job):
    found = job(spark, empty)
    assert found.columns and found.collect() == []
