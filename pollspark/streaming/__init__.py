"""Continuous ingestion of delivery files with Structured Streaming.

Each micro-batch appends its typed delivery lines to a log folder partitioned
by batch id and refreshes the derived tables for the groups it touches. All
writes of batch ``n`` go to ``.../batch=n`` in overwrite mode, so a batch that
Spark replays after a failure rewrites the same content: nothing is lost or
counted twice. Readers resolve the current state from the logs (latest
delivery of each wave, latest refresh of each group).
"""

__all__ = [
           ]
