"""The current client table, kept up to date from the client changelog stream.

Each micro-batch publishes its changes, folded to the latest change per key
(deletes included), into its own folder ``batch_id=N`` of the table.  A
replayed batch rewrites the same folder, so publishing is idempotent.  The
current table is the fold of all published change sets: the latest change per
key, by log position, with deletes removed.  Writers never rewrite the whole
table; readers fold only what has been published, so an enrichment batch that
reads the table sees exactly the changes committed before it started.

:func:`compact` folds the change sets up to a batch into one snapshot folder
``snapshot=N``; readers then take the newest snapshot plus the change sets
published after it, so reads stop growing with the number of batches.  The
change sets a snapshot covers are left in place for the stream's owner to
expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tvaudience.operators.changelog import latest_by_key
from tvaudience.session import written_folders
from tvaudience.sources.topics import BATCH_COLUMN, batch_folder, batch_numbers
from tvaudience.streaming.runner import StreamPaths, Trigger, start_batch_writer, write_batch

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("mac", T.StringType()),
    ]
)


def publish_changes(changes: DataFrame, table: str, batch_id: int) -> None:
    """Publish one micro-batch of client changes as its folded change set.

    A replayed micro-batch holds the same changes, so a set that was written
    completely stays as it is and readers never miss it.
    """
    if batch_id in _complete(changes.sparkSession, table, BATCH_COLUMN):
        return
    folded = latest_by_key(changes.select(*CHANGE_SCHEMA.names), keep_deletes=True)
    write_batch(folded.select(*CHANGE_SCHEMA.names), table, batch_id)


def start_client_table(
    changes: DataFrame,
    paths: StreamPaths,
    trigger: Trigger = Trigger(),
    name: str | None = None,
    compact_every: int | None = None,
):
    """Stream client changes (key, offset, partition, ts, deleted, client_id, mac) into a published table.

    With ``compact_every``, every that many micro-batches the published
    change sets are folded into a snapshot right after the batch publishes,
    so readers keep folding a bounded number of change sets.
    """
    if compact_every is not None and compact_every <= 0:
        raise ValueError("compact_every must be positive")

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_changes(batch, paths.output, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, paths.output, batch_id)

    return start_batch_writer(changes, paths, handle, trigger, name=name)


def _complete(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Numbers of the completely written folders ``column=N`` in ``folder``."""
    return batch_numbers(written_folders(spark, folder), column)


def _changes_up_to(spark: SparkSession, table: str, up_to_batch: int | None) -> DataFrame:
    """The newest snapshot at or before ``up_to_batch`` plus the change sets published after it.

    Folders that are still being written are left out, so a reader never sees
    a part of a snapshot or of a change set.
    """
    within = lambda number: up_to_batch is None or number <= up_to_batch
    snapshots = [n for n in _complete(spark, f"{table}/_snapshots", "snapshot") if within(n)]
    after = snapshots[-1] if snapshots else -1
    folders = [f"{table}/_snapshots/snapshot={after}"] if snapshots else []
    folders += [batch_folder(table, n) for n in _complete(spark, table, BATCH_COLUMN) if within(n) and n > after]
    if not folders:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*folders)


def read_current_clients(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The client table: latest published change per key, deletes removed; as it was at ``version`` if one is given.

    A version is the number of the last micro-batch that it holds, -1 for none.
    """
    return latest_by_key(_changes_up_to(spark, table, version)).drop("deleted")


def pinned_version(spark: SparkSession, table: str, output: str, batch_id: int) -> int:
    """The version of the client table that micro-batch ``batch_id`` of a job uses: the newest when it first runs.

    It is written to ``_client_versions`` in the job's output, which a repeated micro-batch reads.
    """
    log = f"{output}/_client_versions"
    if batch_id not in _complete(spark, log, BATCH_COLUMN):
        published = _complete(spark, table, BATCH_COLUMN)
        newest = spark.createDataFrame([(published[-1] if published else -1,)], "version int")
        write_batch(newest.coalesce(1), log, batch_id)
    return spark.read.parquet(batch_folder(log, batch_id)).first().version


def compact(spark: SparkSession, table: str, up_to_batch: int) -> None:
    """Fold every change set up to ``up_to_batch`` into snapshot ``up_to_batch``.

    Deletes stay in the snapshot as the latest change of their key, so change
    sets that precede the snapshot can never revive a deleted key.  Running it
    again for the same batch leaves a complete snapshot as it is.
    """
    if up_to_batch in _complete(spark, f"{table}/_snapshots", "snapshot"):
        return
    folded = latest_by_key(_changes_up_to(spark, table, up_to_batch), keep_deletes=True)
    folded.select(*CHANGE_SCHEMA.names).write.mode("overwrite").parquet(
        f"{table}/_snapshots/snapshot={int(up_to_batch)}"
    )
