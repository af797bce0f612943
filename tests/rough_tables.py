"""Build a copy of the sample tables with nulls and duplicates injected for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: the non-nullable columns and the allowed duplicates ('keys', or only identical 'rows').
_TABLE_CONSTRAINTS = {
    "nodes": (["id"], "keys"),
    "edges": (["id"], None),
    "export_entities": (["node_id"], "keys"),
    "export_officers": (["node_id"], "keys"),
    "export_intermediaries": (["node_id"], "keys"),
    "export_addresses": (["node_id"], "keys"),
    "export_relationships": ([], "keys"),
    "csv_lines": (["batch_id", "file_name", "line_no", "line_text"], None),
    "node_requests": (["request_id", "requested_at", "endpoint"], "rows"),
    "node_pairs": (["pair_id"], None),
    "watchlist": (["term_id"], None),
    "saved_searches": (["search_id"], None),
    "region": (["r_regionkey", "r_name"], None),
    "nation": (["n_nationkey", "n_name", "n_regionkey"], None),
    "customer": (["c_custkey"], None),
    "supplier": (["s_suppkey"], None),
    "part": (["p_partkey"], None),
    "orders": (["o_orderkey"], None),
    "lineitem": (["l_orderkey"], "keys"),
}


def inject_nulls_and_duplicates(
    source_dir: str, target_dir: Path, fraction: float = 0.04
) -> None:
    """Copy the tables, nulling cells and duplicating rows at a rate of about `fraction`."""
    rng = random.Random(7)
    for name, (non_null_columns, duplicate_mode) in _TABLE_CONSTRAINTS.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        if duplicate_mode == "rows":
            # Duplicates must stay identical, so deduplicate now and add new ones after injecting nulls.
            rows = list({tuple(row.values()): row for row in rows}.values())
        elif duplicate_mode == "keys":
            rows += [dict(row) for row in rows if rng.random() < 2 * fraction]
        for row in rows:
            row.update(
                {
                    c: None
                    for c in row
                    if c not in non_null_columns and rng.random() < fraction
                }
            )
        if duplicate_mode:
            rows += [row for row in rows if rng.random() < fraction]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
