import re

import pytest
from pyspark.sql import DataFrame

from knotwork.plans import partitions
from knotwork.session import default_setting
from tests.support import make_graph


@pytest.fixture
def large_star(spark, monkeypatch):
    """Yield a star graph that Spark processes in one task, or in several under `small_tasks`."""
    monkeypatch.setitem(
        partitions._SMALL_TASK_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        2000,
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    ):
        with default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        ):
            yield make_graph(spark, [(0, leaf) for leaf in range(1, 2001)])


@pytest.fixture
def shuffled_columns(spark, capsys):
    """Disable automatic broadcast joins and yield a function listing each shuffle's columns."""

    def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        assert exchange_inputs
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]

    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield get_shuffled_columns
