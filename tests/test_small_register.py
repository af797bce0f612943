"""Tests for reports on a synthetic company register small enough to verify by hand."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from knotwork.jobs import neighbors
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_arrow_table, rows

ALDER, BIRCH, CEDAR, ANN, BOB, AGENT, TOWER, COTTAGE = range(1, 9)
LONER, UNKNOWN = -9, 99
SHELL_COMPANY_IDS = range(100, 126)
EARLY, LATE = date(2001, 1, 1), date(2010, 1, 1)

# Ann and Bob are officers of Alder, which holds shares in Birch, which holds shares in Cedar.
# Alder and 26 shell companies are registered at the Tower address.
TABLES = {
    "nodes": (
        f"{NODES_SCHEMA}, jurisdiction string, country_codes string, incorporation_date date, "
        "struck_off_date date",
        [
            (ALDER, "Alder", "entity", "XA", None, EARLY, None),
            (BIRCH, "Birch", "entity", "XB", None, LATE, LATE),
            (BIRCH, "Birch Renamed", "entity", "XB", None, None, None),
            (CEDAR, "Cedar", "entity", "XB", None, None, None),
            (ANN, "Ann  Ash", "officer", None, "aa; BB;;AA", None, None),
            (BOB, "Bob", "officer", None, "AA", None, None),
            (AGENT, "Agent", "intermediary", None, None, None, None),
            (TOWER, "Tower", "address", None, None, None, None),
            (COTTAGE, "Cottage", "address", None, None, None, None),
            (LONER, "Loner", None, None, None, None, None),
            *(
                (company_id, "Shell", "entity", None, None, None, None)
                for company_id in SHELL_COMPANY_IDS
            ),
        ],
    ),
    "edges": (
        f"{EDGES_SCHEMA}, start_date date, share_pct double",
        [
            (1, ANN, ALDER, "officer_of", None, None),
            (2, ANN, ALDER, "officer_of", None, None),
            (3, BOB, ALDER, "officer_of", None, None),
            (4, ANN, BIRCH, "officer_of", None, None),
            (5, UNKNOWN, ALDER, "officer_of", None, None),
            (6, ANN, ALDER, "shareholder_of", None, 50.0),
            (7, ALDER, BIRCH, "shareholder_of", None, 50.0),
            (8, ANN, BIRCH, "shareholder_of", None, 25.0),
            (9, BIRCH, CEDAR, "shareholder_of", None, 25.0),
            (10, BOB, CEDAR, "shareholder_of", None, 250.0),
            *(
                (10 + n, AGENT, n, "intermediary_of", None, None)
                for n in (ALDER, BIRCH, CEDAR)
            ),
            (14, ALDER, COTTAGE, "registered_address", LATE, None),
            (15, ALDER, TOWER, "registered_address", EARLY, None),
            (16, BOB, BOB, None, None, None),
            (17, None, BOB, "same_as", None, None),
            *(
                (company_id, company_id, TOWER, "registered_address", None, None)
                for company_id in SHELL_COMPANY_IDS
            ),
        ],
    ),
    "node_pairs": (
        "pair_id bigint, from_id bigint, to_id bigint",
        [(1, ANN, AGENT), (2, TOWER, COTTAGE), (3, ANN, UNKNOWN)],
    ),
    "node_requests": (
        "request_id bigint, endpoint string, node_ref string, direction string, max_depth int",
        [(1, "neighbors", "008", None, 3), (2, "neighbors", "100", "both", 4)],
    ),
    "watchlist": (
        "term_id bigint, term string",
        [(1, " ann ash"), (2, "CEDAR"), (3, "Alde")],
    ),
}


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("register")
    for name, (schema, records) in TABLES.items():
        pq.write_table(make_arrow_table(records, schema), folder / f"{name}.parquet")
    return str(folder)


def test_single_requests_do_not_require_request_log(spark, register):
    assert rows(neighbors.node_lookup(spark, register, "002"), "display_name") == [
        ("Birch",)
    ]
    counts = neighbors.neighbor_count_by_type(spark, register, ALDER, "out")
    assert rows(counts, "node_type", "edge_count") == [("address", 2), ("entity", 2)]
