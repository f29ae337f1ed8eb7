"""Streaming sources of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line string"


def line_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
               schema: str = LINE_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """New files of ``folder`` as a stream of ``(file_name, line)`` rows;
    ``max_files_per_trigger`` caps the files taken per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files, tagged with their file name."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).selectExpr("_metadata.file_name AS file_name", "value AS line")


def topic_lines(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Message values of a Kafka topic as lines (needs the Kafka connector).

    ``starting_offsets`` is 'earliest', 'latest' or a JSON map of explicit
    partition offsets; ``max_offsets_per_trigger`` caps records per batch
    (a total over all partitions).  Progress after the start lives in the
    query's checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().selectExpr("topic AS file_name", "CAST(value AS STRING) AS line")
