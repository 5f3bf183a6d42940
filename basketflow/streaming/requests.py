"""Answer prediction requests as they arrive, exactly once per request id.

The request log is read as a file stream.  Retries and copies share a
``request_id``: keyed state remembers every id seen so far, so only the first to arrive
is answered, no request is too late, and a micro-batch costs as much as its own requests.

Each micro-batch is scored with the batch operator and appended with its
batch id.  Spark commits a batch's files
atomically and replays an uncommitted batch after a restart from the
checkpoint; :func:`read_answers` keeps one row per ``(request_id,
instance)``, preferring the earliest batch, so a replay can never show twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators import serving

REQUEST_SCHEMA = "request_id bigint, model string, sent_at timestamp, received_at timestamp, body string"


def as_glob(path: str) -> str:
    """A glob that matches exactly ``path``, file or folder: file streams don't watch the path of a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def request_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The request log under ``path`` (a Parquet file, folder or glob) as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_answering(stream: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, answers_path: str,
                    rejected_path: str, checkpoint_path: str, k: int = 10, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``.

    Requests are answered however late they arrive.
    """
    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the answers and the rejects
        try:
            for rows, path in zip(serving.score_id_requests(batch, user_vectors, item_vectors, k),
                                  (answers_path, rejected_path), strict=True):
                rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
        finally:
            batch.unpersist()

    writer = (stream.where(F.col("model") == "ids").dropDuplicates(["request_id"]).writeStream.foreachBatch(answer_batch)
              .option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """The answer table: one row per ``(request_id, instance)``, from the earliest batch that answered it."""
    raw = spark.read.parquet(answers_path)
    first = raw.groupBy("request_id").agg(F.min("batch_id").alias("_first"))
    kept = raw.join(first, (raw.request_id == first.request_id) & (raw.batch_id == first._first), "left_semi")
    w = Window.partitionBy("request_id", "instance").orderBy("batch_id")
    return (kept.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*serving.ANSWER_COLUMNS))
