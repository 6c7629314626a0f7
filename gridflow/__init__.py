"""gridflow: grid-square landing analytics on Spark.

Sensors report each landing of a tagged bee as ``bee_id,ts,x,y``. gridflow
turns those reports into

* landing and distinct-bee counts per grid square per tumbling window
  (batch, streaming, dense, gap-filled, running and approximate forms),
* exact late-arrival detection in arrival order, with correction counts,
* per-bee visited squares and "traveller" detection (more than K squares),
  reported once, and
* a travellers table that can be replaced, merged into idempotently,
  deduplicated and reconciled.

Everything is a DataFrame-to-DataFrame function; the same operators serve
batch tables and Structured Streaming micro-batches.
"""

from gridflow.config import GridSpec, DEFAULT_GRID, DEFAULT_WINDOW_SECONDS, DEFAULT_K

__all__ = ["GridSpec", "DEFAULT_GRID", "DEFAULT_WINDOW_SECONDS", "DEFAULT_K"]
