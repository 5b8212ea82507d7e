"""Streaming reads of the transaction lines with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import SCHEMAS, conform


def stream_path(root: str, name: str) -> str:
    """A glob naming ``<root>/<name>.parquet``, whether it is one file or a folder of
    files; the file source re-lists it each trigger, so new files are picked up."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """transaction_lines as a stream of new files, in arrival order; NaN becomes null."""
    declared = SCHEMAS["transaction_lines"]
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_path(root, "transaction_lines"))
    return lines.select(*[conform(f.name, f.dataType, f.dataType) for f in declared.fields])
