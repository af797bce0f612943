"""Deep pagination without sorting or materializing the full result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import broadcast_if_small, skew_join
from knotwork.plans.ranking import number_within
from knotwork.plans.staging import staged

# Number of id ranges that a search's matches are split into. Only about three are sorted.
_RANGE_COUNT = 1000


def fetch_deep_pages(matches: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Return the rows of each `search_id` where `page_offset` < `rank` <= `page_end`.

    `order_by` must start with the numeric `id`, ascending with nulls last. A quantile sketch, with
    an error much smaller than one range, gives lower and upper id bounds for the page. Matches
    below the lower bound are only counted, and only those within the bounds are sorted. The result
    is exact.
    """
    sort_key = F.expr("coalesce(double(id), double('inf'))")
    percentiles = F.expr(
        f"array({', '.join(f'{n / _RANGE_COUNT}D' for n in range(_RANGE_COUNT + 1))})"
    )
    bounds = staged(
        matches.groupBy("search_id", "page_offset", "page_end")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(sort_key, percentiles, 10 * _RANGE_COUNT).alias("ids"),
        )
        .filter("n > page_offset")
        .selectExpr(
            "search_id",
            f"nvl(get(ids, int(page_offset / n * {_RANGE_COUNT}) - 1), double('-inf')) AS _low",
            f"nvl(get(ids, int(least(page_end, n) / n * {_RANGE_COUNT}) + 2), double('inf')) AS _high",
        )
    )
    with_bounds = skew_join(matches, broadcast_if_small(bounds), "search_id")
    skipped_counts = (
        with_bounds.filter(sort_key < F.col("_low")).groupBy("search_id").count()
    )
    candidates = staged(
        with_bounds.filter(sort_key.between(F.col("_low"), F.col("_high")))
    )
    ranked = number_within(candidates, ["search_id"], order_by, "rank")
    return (
        skew_join(ranked, skipped_counts, "search_id", "left")
        .withColumn("rank", F.expr("rank + coalesce(count, 0)"))
        .filter("rank > page_offset AND rank <= page_end")
        .drop("_low", "_high", "count")
    )
