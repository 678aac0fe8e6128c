from statistics import fmean

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hourmart.llm import cli, queries
from hourmart.registry import defining_sql
from hourmart.storage.scratch import materialize
from tests.helpers import assert_matches_sql
from tests.llm.corpus import brute_force_duplicate_groups, read_sample_rows
from tests.llm.test_credentials import expected_scan


@pytest.fixture(scope="module")
def empty_source(sample_source, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for table in "documents", "labels", "embeddings", "pages":
        schema = pq.read_schema(f"{sample_source}/{table}.parquet")
        pq.write_table(schema.empty_table(), source_dir / f"{table}.parquet")
    return str(source_dir)


def test_each_stage_transforms_previous_stage_output(spark, sample_source):
    docs_df = queries.read_table(spark, sample_source, "documents")
    duplicate_row = (-3, "twice", None, "src0", 5)
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", None, 0),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = docs_df.union(spark.createDataFrame(edge_cases, docs_df.schema))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_source))
        stage_outputs.append(docs_df.collect())
        assert name == "packing" or docs_df.dtypes == input_dtypes
    non_toxic, deduplicated, masked, sampled, pieces = stage_outputs

    retained_ids = {row.doc_id for row in non_toxic}
    labels = read_sample_rows(sample_source, "labels", "doc_id", "toxic")
    clean_retained, toxic_retained = (
        [doc_id in retained_ids for doc_id, toxic in labels if toxic == label]
        for label in (0, 1)
    )
    # The sample has only about 40 toxic training examples, spread across four languages.
    assert fmean(clean_retained) > 0.97 and fmean(toxic_retained) < 0.25

    groups = brute_force_duplicate_groups(
        [(row.doc_id, row.text) for row in non_toxic], 5
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {canonical_id for _, canonical_id in groups.values()}
    )

    secret_free = {
        row for row in deduplicated if not any(expected_scan(0, row.text)[1:4])
    }
    assert len(secret_free) < len(deduplicated) == len(masked) and secret_free < set(
        masked
    )
    assert not any(any(expected_scan(0, row.text)[1:4]) for row in masked)
    assert all(row.text is None or row.n_chars == len(row.text) for row in masked)

    assert set(sampled) < set(masked)
    assert len(sampled) == pytest.approx(
        queries.MIXTURE_SAMPLE_FRACTION * len(masked), rel=0.15
    )
    assert {row.doc_id for row in pieces} == {row.doc_id for row in sampled}


@pytest.mark.parametrize(
    "job", [*cli.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


@pytest.mark.parametrize(
    "job", [*filter(defining_sql, cli.JOBS)], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(spark, data_dir, job):
    source = str(data_dir / "sf0.001")
    assert_matches_sql(job(spark, source), defining_sql(job), source)


def test_cli_writes_parquet_output(spark, sample_source, tmp_path):
    output = str(tmp_path / "texts")
    assert cli.main(["page_texts", "--source", sample_source, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 250
