import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from knotwork.llm import jobs
from knotwork.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards,
    write_shards,
)
from knotwork.sources.store import read_table
from tests.llm.corpora import row_multiset, documents, edge_case_rows


def assert_balanced_and_contiguous(sharded, n_shards: int):
    slot_counts = row_multiset(sharded, "shard", "slot")
    sizes = Counter(shard for shard, _ in slot_counts.elements())
    assert slot_counts == Counter(
        (n, slot) for n in range(n_shards) for slot in range(sizes[n])
    )
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_range_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    grid = spark.range(64 * 64).selectExpr(
        "exp(id % 64) AS x",
        "format_string('https://example.org/%02d', id div 64) AS `the.url`",
    )
    dimensions = ["x", "the.url"]
    folder = str(tmp_path)
    stored = write_shards(
        assign_hilbert_shards(grid, dimensions, 16), folder, dimensions
    )
    url_range = ("https://example.org/48", "https://example.org/63")
    for ranges in ({"x": (0.0, np.exp(15.5).item())}, {"the.url": url_range}):
        result = read_shards(spark, folder, ranges)
        assert result.count() == 16 * 64
        assert len(result.inputFiles()) <= len(stored.inputFiles()) / 3
    assert read_shards(spark, folder, {"x": (-2.0, -1.0)}).count() == 0


@pytest.mark.parametrize("copies", [0, 200])
def test_shards_are_balanced_with_edge_cases_and_skew(spark, copies):
    rows = edge_case_rows() + [(9, "same", "a")] * copies
    sharded = assign_hilbert_shards(
        documents(spark, rows), ["source", "doc_id", "value"], 16
    )
    assert row_multiset(sharded, "doc_id", "text", "source", "rank") == Counter(
        (*r, "extra") for r in rows
    )
    assert_balanced_and_contiguous(sharded, 16)


def test_empty_input_produces_empty_table(spark, tmp_path):
    sharded = assign_hilbert_shards(documents(spark, []), ["source"], 4)
    assert write_shards(sharded, str(tmp_path), ["source"]).count() == 0
    assert read_shards(spark, str(tmp_path), {"source": ("a", "b")}).count() == 0


def test_sharding_job_round_trips_all_documents(spark, small_folder):
    docs = read_table(spark, small_folder, "documents").collect()
    shards = jobs.build_document_shards(spark, small_folder)
    assert row_multiset(
        shards, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (
            doc.doc_id,
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in docs
    )
    assert_balanced_and_contiguous(shards, 16)
