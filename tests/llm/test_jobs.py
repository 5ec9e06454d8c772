"""Test the jobs on the sample corpus against SQL or plain Python reference implementations."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from platbook.cli import main
from platbook.llm.__main__ import JOBS, OPTIONS
from tests.llm.support import table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(table(spark, schema, []).toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_from_cli_on_empty_tables(empty_corpus, capsys, job):
    main([job, empty_corpus], JOBS, OPTIONS)
    assert "Empty DataFrame" in capsys.readouterr().out
