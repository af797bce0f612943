"""Check that streaming output is independent of input order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.jobs.catalog import result_sql
from knotwork.streaming.append_table import AppendTable
from knotwork.streaming.keyed_table import KeyedTable
from tests.support import make_dataframe, rows

STREAMED_TABLES = {
    "stream_edge_ingest": "edges",
    "stream_node_upsert": "nodes",
    "stream_neighbor_counts": "edges",
    "stream_identity_clusters": "edges",
    "stream_request_audit": "node_requests",
    "stream_watchlist_alerts": "edges",
    "stream_registration_bursts": "edges",
}

# Jobs whose output directory is the result table itself.
KEYED_STREAMS = {"node_upsert", "neighbor_counts", "identity_clusters", "request_audit"}


def remove_last_batch_commit(out_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = out_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("renames", [1, 2])
def test_keyed_table_prunes_partitions_and_recovers_interrupted_batch(
    spark, tmp_path, stopped_after_renames, renames
):
    schema = "key int, total bigint"

    def open_table(partition_expr: str = "key") -> KeyedTable:
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("total").alias("total"))

        return KeyedTable(
            spark, str(tmp_path), StructType.fromDDL(schema), sum_by_key, partition_expr
        )

    assert rows(open_table().read()) == []
    open_table().apply(
        lambda: make_dataframe(spark, [(1, 1), (2, 2), (None, 10)], schema), 0
    )
    batch_df = make_dataframe(spark, [(1, 5), (None, 5)], schema)
    (unaffected_file,) = tmp_path.glob("table_part=2/batch-*")
    original_bytes = unaffected_file.read_bytes()
    # This file is corrupted on purpose, so that reading it would fail.
    unaffected_file.write_bytes(b"unreadable")
    with stopped_after_renames(renames):
        open_table().apply(lambda: batch_df, 1)
    table = open_table()
    assert [table.apply(lambda: batch_df, n) for n in (1, 2, 3, 3)] == [
        False,
        True,
        True,
        False,
    ]
    assert table.apply(lambda: batch_df.limit(0), 4)
    unaffected_file.write_bytes(original_bytes)

    assert rows(table.read()) == [(1, 16), (2, 2), (None, 25)]
    assert len(list(tmp_path.glob("_replaced/[0-9a-f]*"))) == 4
    with pytest.raises(ValueError, match="not partitioned by"):
        open_table("key % 2").apply(lambda: batch_df, 5)


def test_append_table_reads_existing_data_only_on_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "ids"), spark.range(0).schema, ["id"])
    for batch_id in (0, 1, 1):
        table.append(spark.range(2 * batch_id, 2 * batch_id + 2), batch_id)
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]
    # This file is corrupted on purpose, so that reading it would fail.
    (tmp_path / "ids" / "part-unreadable.parquet").write_bytes(b"unreadable")
    table.append(spark.range(4, 6), 2)
