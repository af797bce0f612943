from contextlib import contextmanager
from itertools import count

import pytest

from knotwork import Graph, files, get_session
from tests.rough_tables import inject_nulls_and_duplicates
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def stopped_after_renames(monkeypatch):
    """Return a context manager that injects and expects a crash after `n_renames` path renames."""

    @contextmanager
    def interrupt_after(n_renames: int):
        original_rename = files.rename
        call_counter = count(1)

        def rename_and_interrupt(*args):
            original_rename(*args)
            if next(call_counter) == n_renames:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "rename", rename_and_interrupt)
            yield

    return interrupt_after


@pytest.fixture(scope="session")
def small_folder():
    """Sample tables with about a thousand nodes."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    """Sample tables with about ten thousand nodes, enough to evaluate estimates and models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_folder(small_folder, tmp_path_factory):
    """The small sample tables with nulls in every nullable column and duplicate rows and keys."""
    folder = tmp_path_factory.mktemp("rough")
    inject_nulls_and_duplicates(small_folder, folder)
    return str(folder)


@pytest.fixture(scope="session")
def awkward_graph(spark):
    """A small graph with unusual node values and parallel, self-loop, dangling and null edges."""
    nodes = [
        (1, "Hub", "person", 1.5),
        (2, "A_b", "company", float("nan")),
        (3, "axb", "company", None),
        (4, "a\\b", "address", 0.0),
        (5, None, None, None),
        (6, "50% Ltd", "company", 2.0),
        (7, "ÉCOLE", "company", None),
        (-8, "Negative", "person", None),
    ]
    edges = [
        (1, 1, 2, "owns"),
        (2, 1, 2, "directs"),
        (3, 2, 1, "pays"),
        (4, 1, 1, "same_as"),
        (5, 1, 99, "owns"),
        (6, 98, 3, "owns"),
        (7, 1, 5, "knows"),
        (8, 2, 6, "owns"),
        (9, 6, 4, "located_at"),
        (10, 1, None, None),
    ]
    return Graph(
        make_dataframe(spark, nodes, f"{NODES_SCHEMA}, score double"),
        make_dataframe(spark, edges, EDGES_SCHEMA),
    )
