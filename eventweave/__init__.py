"""eventweave: correlate business-process events on Spark.

Events of process instances arrive from a topic in mixed writer schemas. The library finds
the correlation id, step name and payload timestamp at any depth of each payload, splits
the events into process starts and the rest, joins the two within a time window by
correlation id, and turns starts and matched pairs into documents routed to daily
indices where the last write wins. Optional paths accumulate documents, build activity
sessions and flush buffered sessions under a ledger. Every operator is a plain function
over DataFrames and Columns, usable on batch tables and on Structured Streaming.
"""

from eventweave.params import FlowParams

__all__ = ["FlowParams"]
