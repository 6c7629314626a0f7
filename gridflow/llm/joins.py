"""Joins that stay balanced if very many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it has more than this part of all rows, so at most so many keys are.
COMMON = 500


def join_to_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key and in ``members`` its number of rows.

    ``total`` is the number of rows. Groups of common keys, ``COMMON`` at most, are
    sent to the rows; only rows of other keys are shuffled. Both tables are read
    more than once, so give stored ones or cheap ones.
    """
    is_common = F.col("members") > total / COMMON
    common = F.broadcast(groups.where(is_common).drop("members"))
    other = rows.join(common.select(*keys), keys, "left_anti").join(groups.where(~is_common).drop("members"), keys)
    return rows.join(common, keys).unionByName(other)
