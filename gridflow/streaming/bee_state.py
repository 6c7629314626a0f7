"""Per-bee streaming state: visited squares and one-time traveller detection.

Each bee's state lives in Spark's state store, keyed by bee id and
checkpointed with the query, so a restart resumes it and a bee already
reported is never reported again. The state per bee is small and bounded
by the grid: at most K squares plus a flag for detection, at most one entry
per square for visited sets.

For detection, each block of input rows is reduced to the first visit of each
(bee, square) with ``mapInPandas`` before the shuffle to the state store. A bee
that sends a large share of all landings therefore reaches its state function
as at most one row per square per block, not as its raw landings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridflow.config import DEFAULT_K

# The state functions below run in Python workers; ship them by value so the
# workers need pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_VISIT_SCHEMA = "bee_id string, square_id int, first_order bigint, first_ts bigint"


def _reduce(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("first_order", kind="mergesort")
    return frame.drop_duplicates(["bee_id", "square_id"], keep="first")


def _first_visits_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _reduce(batch)


def first_visits_per_block(usable: DataFrame, order_col: str) -> DataFrame:
    """bee_id, square_id, first_order, first_ts: earliest landing per (bee, square) in each block of rows.

    Stateless, so it runs on streaming input; exact first visits follow
    from taking the minimum again after the shuffle.
    """
    rows = usable.select("bee_id", "square_id", usable[order_col].alias("first_order"),
                         usable["ts"].alias("first_ts"))
    return rows.mapInPandas(_first_visits_in_batches, FIRST_VISIT_SCHEMA)


# -------------------------------------------------------------- detection

DETECTION_SCHEMA = "bee_id string, square_count bigint, detected_order bigint, detected_ts bigint"
DETECTION_STATE = "squares array<int>, detected boolean"


def _detector(k: int):
    def detect(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bee = key[0]
        seen: set[int] = set()
        if state.exists:
            squares, detected = state.get
            if detected:
                for _ in chunks:
                    pass
                return
            seen = set(int(s) for s in (squares or []))
        firsts = None
        for chunk in chunks:
            fresh = chunk[~chunk["square_id"].isin(seen)]
            if fresh.empty:
                continue
            firsts = _reduce(fresh if firsts is None else pd.concat([firsts, fresh], ignore_index=True))
        if firsts is None:
            return
        firsts = firsts.sort_values(["first_order", "square_id"], kind="mergesort")
        needed = k + 1 - len(seen)
        if len(firsts) >= needed:
            hit = firsts.iloc[needed - 1]
            state.update(([], True))
            yield pd.DataFrame({
                "bee_id": [bee], "square_count": [k + 1],
                "detected_order": [int(hit["first_order"])], "detected_ts": [int(hit["first_ts"])],
            })
        else:
            state.update((sorted(seen | set(int(s) for s in firsts["square_id"])), False))
    return detect


def detect_travellers_stream(usable: DataFrame, k: int = DEFAULT_K, order_col: str = "seq") -> DataFrame:
    """Streaming: each bee once, at the landing that adds its (K+1)-th distinct square.

    Append output; no timeout, because expiring a bee's state would allow
    a second report.
    """
    return (
        first_visits_per_block(usable, order_col)
        .groupBy("bee_id")
        .applyInPandasWithState(_detector(k), DETECTION_SCHEMA, DETECTION_STATE,
                                "append", GroupStateTimeout.NoTimeout)
    )


# -------------------------------------------------------------- visited sets

def visited_squares_stream(usable: DataFrame, over_k: int | None = None) -> DataFrame:
    """Streaming, in update mode: each batch publishes the bees whose visited set grew.

    With ``over_k``, only bees past K distinct squares are published.
    """
    visited = (usable.select("bee_id", "square_id").dropDuplicates()
               .groupBy("bee_id").agg(F.sort_array(F.collect_set("square_id")).alias("squares"))
               .withColumn("square_count", F.size("squares").cast("bigint")))
    return visited if over_k is None else visited.where(F.col("square_count") > F.lit(over_k))
