"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few baskets that share many items would make it enumerate
every subset of them. PrefixSpan has a limit, so each basket is mined as a single-itemset sequence.
"""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size, sort_array

from turnout.operators.skew import repartition_by_keys
from turnout.sources.scratch import materialize

# Maximum number of items in a prefix's projected database for it to be mined in one task. Above
# this, the prefix is extended by distributed counting, which splits the work for popular items.
ITEMS_PER_TASK = 2_000_000


def find_frequent_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of 2 to ``max_size`` ``items`` found in ``n >= min_count`` baskets.

    ``baskets`` has ``num_baskets`` rows, each with a unique ``id`` and a list of distinct ``items``.
    """
    if num_baskets < min_count:
        return baskets.select("items", lit(0).cast("long").alias("n")).limit(0)
    prefix_span = PrefixSpan(
        # PrefixSpan rounds the minimum count up; subtract 0.5 to guard against floating-point error.
        minSupport=(min_count - 0.5) / num_baskets,
        maxPatternLength=max_size,
        maxLocalProjDBSize=ITEMS_PER_TASK,
    )
    sequences = repartition_by_keys(baskets, "id").select(
        array("items").alias("sequence")
    )
    patterns = materialize(
        prefix_span.findFrequentSequentialPatterns(sequences), "frequent-sets"
    )
    itemsets = patterns.select(sort_array(col("sequence")[0]), "freq").toDF(
        "items", "n"
    )
    return itemsets.filter(size("items") >= 2)
