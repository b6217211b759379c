"""Listen topics: streaming reads and message publishing.

With a Kafka connector on the classpath a topic is read with the ``kafka``
source; key and value arrive as bytes and are cast to text, and the broker's
timestamp becomes ``msg_time``.  Without a broker, a *message folder* stands in
for the topic: Parquet files with the columns of :data:`encore.schemas.MESSAGE`,
read with Spark's file stream source (each new file is new data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.schemas import MESSAGE


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      **options: str) -> DataFrame:
    """Subscribe to ``topic``; returns the message columns with text key and value.

    Progress lives in the query checkpoint, so a restart continues from the last
    committed offsets rather than from ``latest``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .options(**options))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_time"))


def read_message_folder_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files of ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(MESSAGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])


def table_location(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder to stream and name filter for a table that is a file or a folder of files.

    A stream reads folders only, so a single file is read through its parent.  A missing
    table is an error rather than an empty stream.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no message table at {path}")
    if files.getFileStatus(path).isDirectory():
        return str(path), None
    return folder, table


def read_message_stream(spark: SparkSession, source: dict) -> DataFrame:
    """Open a message stream from a source description.

    ``{"kafka": servers, "topic": name, ...}`` reads a broker topic;
    ``{"folder": path, "glob": pattern, "max_files_per_trigger": n}`` reads a
    message folder; ``{"folder": path, "table": name}`` one table of a folder.
    """
    if "table" in source:
        folder, glob = table_location(spark, source["folder"], source["table"])
        return read_message_folder_stream(spark, folder, glob, source.get("max_files_per_trigger"))
    if "kafka" in source:
        extra = {k: v for k, v in source.items() if k not in ("kafka", "topic")}
        return read_kafka_stream(spark, source["kafka"], source["topic"], **extra)
    return read_message_folder_stream(spark, source["folder"], source.get("glob"),
                                      source.get("max_files_per_trigger"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a message folder or table."""
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])


def write_messages(messages: DataFrame, sink: dict) -> None:
    """Publish ``(key, value)`` messages.

    ``{"kafka": servers, "topic": name}`` sends them to a broker topic, one
    record per row, from the executors in parallel; ``{"folder": path}`` writes a
    message folder instead (Parquet, or ``"format": "json"``).
    """
    if "kafka" in sink:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink["kafka"])
         .option("topic", sink["topic"]).save())
        return
    fmt = sink.get("format", "parquet")
    messages.write.mode(sink.get("mode", "overwrite")).format(fmt).save(sink["folder"])
