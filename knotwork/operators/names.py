"""Duplicate name detection, ignoring case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.text import name_key
from knotwork.operators.lookup import node_ids
from knotwork.plans.joins import skew_join

_NAME_KEY_COLUMNS = ["node_type", "name_key"]


def same_name_groups(nodes: DataFrame) -> DataFrame:
    """Return ids that share a type and name with another id, with `group_min_id` and `group_size`.

    Groups are summarized rather than expanded into pairs, so the cost stays linear even when
    a placeholder name appears on a third of all rows.
    """
    keys = name_keys(nodes)
    duplicate_groups = _name_groups(keys, "group_min_id", "group_size").filter(
        "group_size > 1"
    )
    return skew_join(keys, duplicate_groups, _NAME_KEY_COLUMNS)


def match_new_names(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Match incoming nodes that have new ids to existing nodes by type and name.

    `match_count` is the number of matching existing ids and `first_match_id` is the smallest.
    """
    new_node_keys = skew_join(
        name_keys(incoming), node_ids(existing), "id", "left_anti"
    )
    groups = _name_groups(name_keys(existing), "first_match_id", "match_count")
    return skew_join(new_node_keys, groups, _NAME_KEY_COLUMNS, "left").selectExpr(
        "id AS node_id",
        *_NAME_KEY_COLUMNS,
        "coalesce(match_count, 0) AS match_count",
        "first_match_id"
    )


def name_keys(nodes: DataFrame) -> DataFrame:
    """Return the distinct (`node_type`, `name_key`, `id`) of rows that have a type and a name."""
    keys = nodes.select("node_type", name_key("display_name").alias("name_key"), "id")
    return keys.filter("node_type IS NOT NULL AND name_key != ''").distinct()


def _name_groups(keys: DataFrame, min_id_alias: str, size_alias: str) -> DataFrame:
    return keys.groupBy(*_NAME_KEY_COLUMNS).agg(
        F.min("id").alias(min_id_alias), F.count("*").alias(size_alias)
    )
