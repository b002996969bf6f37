"""Tests that retries are idempotent when tasks fail after completing their work."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from phraseshelf.llm import jobs, tasks
from tests.compare import collect_sorted_rows

# Only jobs whose tasks run Python are covered; the others hold no state outside Spark.
JOBS = (
    jobs.group_similar_documents,
    jobs.group_similar_vectors,
    jobs.classify_quality,
    jobs.predict_languages,
    jobs.store_token_ids,
    jobs.pack_documents,
    jobs.apply_quality_rules,
    jobs.encode_and_decode,
)


def fail_first_attempts(monkeypatch):
    """Inject a failure into the final step of each task's first attempt."""

    def fail_once():
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(tasks, "_release_memory", fail_once)


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("retries")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(samples / "sf0.001" / name), input_dir / name)
    # Synthetic vectors: 40 groups of three near duplicates.
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(40, 32)), (3, 1)) + rng.normal(
        0, 0.25, (120, 32)
    )
    embeddings = pa.table({"vec_id": range(120), "embedding": list(vectors)})
    pq.write_table(embeddings, input_dir / "embeddings.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    def run_job(job):
        return collect_sorted_rows(job(spark, data_dir))

    def run_all_jobs():
        with ThreadPoolExecutor(len(JOBS)) as pool:
            return {job: pool.submit(run_job, job) for job in JOBS}

    baseline = run_all_jobs()
    with pytest.MonkeyPatch.context() as monkeypatch:
        fail_first_attempts(monkeypatch)
        return baseline, run_all_jobs()


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_produce_same_rows(job, outcomes):
    baseline, retried = (futures[job].result() for futures in outcomes)
    assert len(retried) > 100 and retried == [
        pytest.approx(row, abs=1e-6) for row in baseline
    ]


def test_ignores_token_files_from_failed_attempts(
    spark, data_dir, tmp_path, monkeypatch
):
    fail_first_attempts(monkeypatch)
    stored_df = jobs.store_token_ids(spark, data_dir, output=str(tmp_path))
    docs_df = jobs.read(spark, data_dir, "documents")
    assert collect_sorted_rows(stored_df.select("doc_id")) == collect_sorted_rows(
        docs_df.select("doc_id")
    )
    assert len(list(tmp_path.glob("*.dac"))) == 2 * len(
        pq.read_table(tmp_path / "index")
    )
