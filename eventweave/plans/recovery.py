"""Messages that were rejected because their writer schema came later than they did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.params import DEFAULT, FlowParams
from eventweave.session import run_dir
from eventweave.sinks.versions import VersionedTables
from eventweave.sources.avro import header_schema_id
from eventweave.sources.tables import read_table
from eventweave.sources.topic import MESSAGE_KEY
from eventweave.streaming.indexer import open_index, store_messages


def recover_rejects(tables: VersionedTables, writer_schemas: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Decode the stored rejects of unknown schemas that have been registered since.

    Recovered messages move to the events and change the documents they belong to; the others
    stay rejects with their present reason. Both happen in one version of the index, so a
    repeated run adds nothing. Returns what became of each message that had been rejected for
    its schema.
    """
    before = tables.current()
    rejected = tables.read("rejects", before).where("reason = 'unknown_schema'")
    store_messages(tables, rejected.drop("reason").limit(0), writer_schemas, before.marks.get("batch", -1) + 1, params)
    after = tables.current()
    events = tables.read("events", after).select(*MESSAGE_KEY, "name", "bpiId", F.col("timestamp").alias("_text"))
    reasons = tables.read("rejects", after).select(*MESSAGE_KEY, "reason")
    found = rejected.drop("reason").join(events, MESSAGE_KEY, "left").join(reasons, MESSAGE_KEY, "left")
    recovered = F.col("reason").isNull()
    return found.select(*MESSAGE_KEY, header_schema_id(F.col("value")).alias("schema_id"),
                        F.coalesce("reason", F.lit("recovered")).alias("status"),
                        F.when(recovered, F.col("timestamp")).alias("event_time"), "name", "bpiId",
                        F.col("_text").alias("timestamp"))


def redecode_rejects(spark: SparkSession, base_dir: str, registered_before: str = "2025-12-01T00:00:00Z",
                     params: FlowParams = DEFAULT) -> DataFrame:
    """Store the topic with the schemas registered before a date, then recover what all
    schemas allow."""
    tables, schemas = open_index(spark, run_dir(spark, "redecode_rejects")), read_table(spark, base_dir, "writer_schemas")
    early = schemas.where(F.col("registered_at") < F.to_timestamp(F.lit(registered_before)))
    store_messages(tables, read_table(spark, base_dir, "topic_messages"), early, 0, params)
    return recover_rejects(tables, schemas, params)
