"""The daily-index sink: last-write-wins tables, idempotent batch writes and bulk bodies.

Documents are stored in a table partitioned by ``index_name``. A write replaces the
document with the same id in the same index only when its version is higher, so replays
and late batches cannot regress a document. For a search engine the same rule is the
external version of a bulk index request.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def latest_by_version(df: DataFrame, keys: Sequence[str], version: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per key, ``fields`` of the row with the greatest ``version`` (a lexicographic tuple).

    ``max_by`` keeps values of any type, including lists of maps, and is combined on the
    map side, so a hot key costs one row per task in the shuffle.
    """
    keys, version, fields = list(keys), list(version), list(fields)
    packed = F.max_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in version]))
    reduced = df.groupBy(*keys).agg(packed.alias("_doc"))
    return reduced.select(*keys, *[F.col("_doc").getField(c).alias(c) for c in fields])


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str],
           fields: Sequence[str]) -> DataFrame:
    """Existing documents with a batch of writes applied: per key the higher version wins
    whole. Adds ``from_batch``. Applying the same batch twice gives the same result."""
    keys, fields = list(keys), list(fields)
    cols = keys + [c for c in fields if c not in keys]
    both = existing.select(*cols, F.lit(False).alias("from_batch")).unionByName(
        batch.select(*cols, F.lit(True).alias("from_batch")))
    # On equal versions the stored document stays, so a replayed batch changes nothing.
    ordered = list(version) + ["_stored"]
    both = both.withColumn("_stored", ~F.col("from_batch"))
    return latest_by_version(both, keys, ordered, [c for c in fields if c not in keys] + ["from_batch"])


def document_body(df: DataFrame) -> DataFrame:
    """Add ``body``: the JSON document with id, latestUpdateTimestamp, startEventAdded and
    relatedEvents, nulls written as JSON null."""
    body = F.struct("id", "latestUpdateTimestamp", "startEventAdded", "relatedEvents")
    return df.withColumn("body", F.to_json(body, _JSON_OPTIONS))


def bulk_bodies(current: DataFrame, version_col: str = "write_time") -> DataFrame:
    """Per current document: its index, id, external version (epoch ms) and JSON body."""
    out = document_body(current)
    return out.select("index_name", "id", F.unix_millis(version_col).alias("version"), "body")


def write_index_table(df: DataFrame, path: str, partition_col: str = "index_name") -> None:
    """Write documents to a table partitioned by index, replacing only the partitions the
    DataFrame holds; rewriting the same rows leaves the table unchanged.

    Rows are rebalanced by index before the write: each index's rows gather in few tasks
    (few files per index), while adaptive execution splits an index larger than the
    advisory partition size over several tasks, so one busy day never lands in one task.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_index_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def upsert_index_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                       version: Sequence[str], fields: Sequence[str], exists: bool) -> DataFrame:
    """Merge a batch into the stored table, rewriting only the indices the batch touches.

    The touched index names are few (one per day in the batch), so they are collected to
    prune the stored table to those partitions before the merge. Returns what was written.
    """
    batch = batch.cache()
    touched = [r[0] for r in batch.select("index_name").distinct().collect()]
    if exists:
        stored = spark.read.parquet(path).where(F.col("index_name").isin(touched))
        merged = upsert(stored.select(*keys, *[c for c in fields if c not in keys]), batch, keys, version, fields)
    else:
        merged = latest_by_version(batch, keys, version, [c for c in fields if c not in keys]).withColumn(
            "from_batch", F.lit(True))
    merged = merged.drop("from_batch")
    # Reading and overwriting the same partitions needs the merge materialised first.
    from eventweave.session import checkpoint_df
    merged = checkpoint_df(spark, merged)
    write_index_table(merged, path)
    batch.unpersist()
    return merged


BulkSender = Callable[[str], dict]


def bulk_actions(rows: Iterable, op_type: str = "index") -> str:
    """Newline-delimited bulk request: one action line with the external version and one
    body line per document."""
    lines = []
    for r in rows:
        action = {op_type: {"_index": r["index_name"], "_id": r["id"], "version": int(r["version"]),
                            "version_type": "external_gte"}}
        lines.append(json.dumps(action, ensure_ascii=False))
        lines.append(r["body"])
    return "\n".join(lines) + "\n"


def check_bulk_response(response: dict, sent: int | None = None) -> int:
    """Count the items of a bulk response; version conflicts mean a newer document is
    already stored and count as success; any other failed item raises, and so does a
    response that doesn't answer for all ``sent`` documents."""
    if sent is not None and len(response.get("items", [])) != sent:
        raise RuntimeError(f"bulk response answers for {len(response.get('items', []))} of {sent} documents")
    failures = []
    for item in response.get("items", []):
        result = next(iter(item.values()))
        status = int(result.get("status", 500))
        if status >= 300 and status != 409:
            failures.append(result)
    if failures:
        raise RuntimeError(f"{len(failures)} bulk items failed, first: {failures[0]}")
    return len(response.get("items", []))


def send_bulk(bodies: DataFrame, make_sender: Callable[[], BulkSender], batch_size: int = 500) -> None:
    """Send documents to a search engine from the executors, in bulk requests of
    ``batch_size`` documents, checking every item of every response.

    ``make_sender`` is called once per task and returns a function that posts a bulk
    payload and returns the parsed response; credentials and TLS settings belong to it.
    """
    from eventweave.session import ship_package

    ship_package(bodies.sparkSession)

    def send_partition(rows):
        sender = make_sender()
        chunk = []
        for row in rows:
            chunk.append(row)
            if len(chunk) >= batch_size:
                check_bulk_response(sender(bulk_actions(chunk)), len(chunk))
                chunk = []
        if chunk:
            check_bulk_response(sender(bulk_actions(chunk)), len(chunk))

    bodies.select("index_name", "id", "version", "body").foreachPartition(send_partition)


def confirmed_bulk(bodies: DataFrame, make_sender: Callable[[], BulkSender], batch_size: int = 500,
                   attempts: int = 3) -> DataFrame:
    """Send documents as ``send_bulk`` does and return each one's (index_name, id, version,
    confirmed), instead of failing where the search engine refuses some.

    Items that fail, or that an answer leaves out, are sent again up to ``attempts`` times, and
    so is a whole request that fails. A conflict with a newer document confirms this one. A
    lost task sends its documents again, which their versions make harmless; keep the result
    before reading it more than once.
    """
    from eventweave.session import ship_package

    ship_package(bodies.sparkSession)

    def confirmed(sender: BulkSender, rows: list[dict]) -> list[bool]:
        try:
            items = sender(bulk_actions(rows)).get("items", [])
        except OSError:  # no connection, a time-out or an answer with an error status
            items = []
        statuses = [int(next(iter(item.values())).get("status", 500)) for item in items]
        return [status < 300 or status == 409 for status in statuses] + [False] * (len(rows) - len(statuses))

    def send(batches):
        sender = make_sender()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.slice(start, batch_size)
                rows, done = part.to_pylist(), [False] * len(part)
                for _ in range(attempts):
                    left = [i for i, ok in enumerate(done) if not ok]
                    if left:
                        for i, ok in zip(left, confirmed(sender, [rows[i] for i in left])):
                            done[i] = ok
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(done)],
                                                 names=["index_name", "id", "version", "confirmed"])

    columns = bodies.select("index_name", "id", "version", "body")
    return columns.mapInArrow(send, "index_name string, id string, version long, confirmed boolean")
