"""Compare job results with reference SQL on sample data containing nulls and duplicates."""

import pyarrow.parquet as pq
import pytest

from knotwork.llm import jobs
from knotwork.llm.result_sql import (
    BENCHMARK_CONTAMINATION_SQL,
    LINE_FREQUENCY_QUALITY_SQL,
)
from tests.llm.corpora import DOCS_SCHEMA, edge_case_rows
from tests.support import make_arrow_table, assert_matches_sql, read_records


@pytest.fixture(scope="module")
def corpus_folder(spark, medium_folder, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_records(medium_folder, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_records(medium_folder, "benchmark")
    ]
    benchmark = make_arrow_table(
        [*items, (None, "of the the"), (7, None)], "item_id long, text string"
    )
    pq.write_table(
        make_arrow_table(docs + docs[::9] + edge_case_rows(), DOCS_SCHEMA),
        folder / "documents.parquet",
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def test_line_frequency_quality_matches_sql(spark, corpus_folder):
    result = jobs.line_frequency_quality(spark, corpus_folder)
    assert_matches_sql(result, corpus_folder, LINE_FREQUENCY_QUALITY_SQL)


def test_benchmark_contamination_matches_sql(spark, corpus_folder):
    result = jobs.benchmark_contamination(spark, corpus_folder)
    assert_matches_sql(result, corpus_folder, BENCHMARK_CONTAMINATION_SQL)
