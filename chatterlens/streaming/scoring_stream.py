"""The scoring service as a Structured Streaming query.

Messages are decoded with the fixed wire schema; each micro-batch is handled
in ``foreachBatch``:

1. the batch is persisted once, so it is read from the source once;
2. storable records (an id and non-empty text) are reduced to the latest per
   (source, id), scored, and written to the store as this batch's partition;
   a failed write is tried again before the batch is given up;
3. per 10-second interval of broker time the batch's message count, valid
   count and whether its write failed go to the status table.

Both writes replace the batch's own folder, so a batch replayed after a
failure leaves the store unchanged. A failed batch is recorded as such and
raises, which stops the query before its offsets commit; a restart from the
checkpoint replays that batch and replaces its outcome.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.operators import decode as D
from chatterlens.operators.scoring import LexiconScorer
from chatterlens.sources import store as S

# Broker-time interval the outcome rows are counted in (the service's trigger).
OUTCOME_INTERVAL = "10 seconds"


def outcome_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """Messages and valid messages per interval of broker time in a batch."""
    interval = F.window("message_time", OUTCOME_INTERVAL).start
    return (batch.groupBy(interval.alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(D.is_storable()).alias("valid"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))


class ScoringBatchWriter:
    """The ``foreachBatch`` function of the scoring service."""

    def __init__(self, store: str, status: str, run: str, scorer=None,
                 write: Callable[[DataFrame, str, str, int], None] = S.write_batch,
                 attempts: int = 3):
        self.store = store
        self.status = status
        self.run = run
        self.scorer = scorer or LexiconScorer()
        self.write = write
        self.attempts = max(1, attempts)

    def _write_with_retries(self, scored: DataFrame, batch_id: int) -> None:
        """Writes the batch, trying again on failure; the write replaces the
        batch's folder, so a retry never doubles rows. Raises after the last
        attempt."""
        for attempt in range(1, self.attempts + 1):
            try:
                self.write(scored, self.store, self.run, batch_id)
                return
            except Exception:
                if attempt == self.attempts:
                    raise

    def _record(self, batch: DataFrame, batch_id: int, failed: bool) -> None:
        (outcome_rows(batch, batch_id).withColumn("failed", F.lit(failed))
         .write.mode("overwrite").parquet(f"{self.status}/run={self.run}/batch_id={batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            try:
                latest = D.latest_records(D.valid_records(batch))
                scored = D.to_scored_shape(self.scorer.score(latest, "text_content"))
                self._write_with_retries(scored, batch_id)
            except Exception:
                self._record(batch, batch_id, failed=True)
                raise
            self._record(batch, batch_id, failed=False)
        finally:
            batch.unpersist()


def decoded_stream(messages: DataFrame) -> DataFrame:
    return D.decode_messages(messages, keep_message_time=True)


def start_scoring_stream(messages: DataFrame, store: str, status: str, checkpoint: str,
                         run: str = "service", scorer=None, trigger: dict | None = None,
                         write: Callable[[DataFrame, str, str, int], None] = S.write_batch,
                         attempts: int = 3) -> StreamingQuery:
    """Starts the service over a streaming message DataFrame.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    10-second processing-time trigger. Offsets live in ``checkpoint``; the
    source's starting offsets apply only to a new checkpoint.
    """
    writer = ScoringBatchWriter(store, status, run, scorer, write, attempts)
    return (decoded_stream(messages).writeStream
            .foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": OUTCOME_INTERVAL}))
            .start())


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str,
                        topics: str = "raw_reddit_comments,raw_youtube_comments",
                        starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The two comment topics as one message stream (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def batch_outcomes(status_rows: DataFrame) -> DataFrame:
    """Outcome per 10-second interval: received, valid, and the status.

    An interval split over several micro-batches is summed. 'failed' when the
    write of any of them failed and was not yet made good by a replay, else
    'written' when the interval held valid text, else 'no_valid_text'.
    """
    totals = (status_rows.groupBy("batch_start")
              .agg(F.sum("received").cast("long").alias("received"),
                   F.sum("valid").cast("long").alias("valid"),
                   F.bool_or("failed").alias("failed")))
    status = (F.when(F.col("failed"), F.lit("failed"))
              .when(F.col("valid") > 0, F.lit("written")).otherwise(F.lit("no_valid_text")))
    return totals.select("batch_start", "received", "valid", status.alias("status"))
