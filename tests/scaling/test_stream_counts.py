from knotwork.streaming.views import track_neighbor_counts
from tests.support import rows


def test_large_batch_is_merged_in_small_tasks(spark, large_star, tmp_path):
    edges = large_star.edges.selectExpr("*", "timestamp_ntz'2025-01-01' AS recorded_at")
    edges.write.parquet(source_dir := str(tmp_path / "edges"))
    stream = spark.readStream.schema(edges.schema).parquet(source_dir)
    counts = track_neighbor_counts(
        stream, large_star.nodes, str(tmp_path / "counts"), buckets=1
    )
    assert rows(counts, "seed_id", "edge_count") == [
        (0, 2000),
        *((n, 1) for n in range(1, 2001)),
    ]
    assert len(counts.inputFiles()) > 1
