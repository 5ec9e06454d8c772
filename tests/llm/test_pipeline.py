"""End-to-end pipeline tests on a synthetic corpus, with one case designed to trigger each filter."""

from collections import Counter

import pytest

import corpus_pipeline
from platbook.sources.outputs import read_published
from tests.llm.support import (
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, QUESTION
from tests.llm.test_sharding import assert_balanced_contiguous_shards
from tests.llm.test_toxicity import LABEL_SCHEMA, document

FIXTURE_DOCUMENTS = {
    1000: document(1000),
    1001: random_text(300, 1001),
    1002: random_text(300, 1001),
    1003: f"{random_text(300, 1001)} and a word more",
    1004: f"{random_text(80, 1004)} {QUESTION}",
    1005: None,
    1006: "",
}


def write_corpus(spark, folder, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "en", [None, "web", "web", "books"][doc_id % 4], len(text or ""))
        for doc_id, text in texts
    ]
    docs = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    ).write.parquet(f"{folder}/labels.parquet")
    table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    texts = [
        *((doc_id, document(doc_id)) for doc_id in range(300)),
        *FIXTURE_DOCUMENTS.items(),
        (1, document(1)),
    ]
    data_dir = write_corpus(spark, tmp_path / "corpus", texts)
    output_dir = str(tmp_path / "run")
    shards = corpus_pipeline.run(spark, data_dir, output_dir=output_dir)

    stages = [
        read_published(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for stage in stages
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in stage.collect()) for stage in stages
    )
    assert Counter(doc_id for doc_id, _ in texts) - non_toxic == Counter(
        [*range(0, 300, 5), 1000]
    )
    assert non_toxic - deduplicated == Counter([1, 1002, 1003])
    assert deduplicated - decontaminated == Counter([1004])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 2
    assert all(row.n_chars == len(row.text) for row in stages[-1].collect())
    assert collect_sorted_tuples(shards.drop("shard", "slot")) == collect_sorted_tuples(
        stages[-1]
    )
    assert_balanced_contiguous_shards(shards.collect(), 8)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    ) == collect_sorted_tuples(shards)


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_corpus_without_words_returns_no_rows(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).count() == 0
