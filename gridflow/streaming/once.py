"""Streams whose records may be delivered again, read so that each comes once.

Kafka sinks deliver at least once. Traveller records are then the same if they name
the same bee, count records if they agree in window, square and count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Python workers then need pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_per_key(records: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Streaming: the record of each key with the smallest ``order_col`` of the batch that first has the key.

    Records are reduced per block of rows before the shuffle, so a key that is
    repeated very often does not send all its records through one task. A key
    is remembered for good in the query's checkpointed state, also across
    restarts. ``keys`` must not be null.
    """
    def reduce(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            yield block.sort_values(order_col).drop_duplicates(keys)

    def first(key: tuple, blocks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = None
        for block in blocks:
            block = block.nsmallest(1, order_col)
            if found is None or block[order_col].iloc[0] < found[order_col].iloc[0]:
                found = block
        if not state.exists:
            state.update((True,))
            yield found

    return records.mapInPandas(reduce, records.schema).groupBy(*keys).applyInPandasWithState(
        first, records.schema, "passed_on boolean", "append", GroupStateTimeout.NoTimeout)
