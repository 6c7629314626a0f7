"""Save traveller records into the travellers table as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridflow.functions.codec import encode_int64
from gridflow.operators.records import saveable_travellers


class TravellerSaver:
    """``foreachBatch`` function merging each batch into a travellers table.

    Records with a null or empty key, or a value that is not 8 bytes, are
    skipped. Each bee without a stored row is inserted once, with the count
    of its first saveable record; stored rows are never changed. The merge
    anti-joins against the table, so replaying a batch inserts nothing new.
    """

    def __init__(self, table):
        self.table = table

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        self.table.insert_new(saveable_travellers(batch))


def traveller_records(detected: DataFrame) -> DataFrame:
    """record_key, record_value, detected_record_id of detected travellers."""
    return detected.select(
        F.col("bee_id").alias("record_key"), encode_int64(F.col("square_count")).alias("record_value"),
        F.col("detected_order").alias("detected_record_id"))


class TravellerTracker:
    """``foreachBatch`` function that publishes newly detected travellers and saves them.

    Every traveller goes to ``sink``; those with an id and no stored row also
    get a row in ``table``. A batch that runs again replaces what it published
    and finds its travellers stored.
    """

    def __init__(self, sink, table):
        self.sink = sink
        self.table = table

    def process(self, detected: DataFrame, epoch_id: int) -> None:
        detected = detected.persist()
        try:
            self.sink.write(traveller_records(detected), epoch_id)
            self.table.insert_new(detected.where("bee_id <> ''").select(
                F.col("detected_order").alias("record_id"), "bee_id", "square_count"))
        finally:
            detected.unpersist()
