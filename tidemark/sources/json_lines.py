"""Submissions that arrive as text files, a JSON object with the columns of the log on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import configure
from tidemark.sources import schemas, store

# Times are read as text first, so that one that can't be read is told from one that is missing.
_ON_A_LINE = T.StructType([T.StructField(f.name, T.StringType() if f.name == "received_at" else f.dataType) for f in schemas.EVENT_REQUESTS])


def submissions(lines: DataFrame) -> DataFrame:
    """The columns of the submission log from lines of text, plus ``line``.

    A line is unreadable if it isn't a JSON object with a whole number ``seq``
    and a time ``received_at``. Its text is then in ``line`` and its other
    columns are null. Blank lines are skipped; unknown fields are ignored.
    """
    read = lines.where(~F.col("value").rlike(r"^\s*$")).withColumn("_row", F.from_json("value", _ON_A_LINE))
    at = F.try_to_timestamp(F.col("_row.received_at"))
    readable = F.col("_row.seq").isNotNull() & at.isNotNull()
    columns = [F.when(readable, at if name == "received_at" else F.col(f"_row.{name}")).alias(name) for name in schemas.EVENT_REQUESTS.fieldNames()]
    return read.select(*columns, F.when(~F.coalesce(readable, F.lit(False)), F.col("value")).alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return submissions(configure(spark).read.text(path))


def stream_lines(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """The lines of files as they arrive in a folder."""
    return submissions(configure(spark).readStream.option("maxFilesPerTrigger", max_files).text(folder))


def keep_unreadable(found: DataFrame, store_dir: str) -> DataFrame:
    """Add the unreadable lines to the store, each text once; return the new ones."""
    broken = found.where("line is not null").select(F.sha2("line", 256).alias("line_id"), "line").distinct()
    return store.append_new(broken.withColumn("part", F.left("line_id", F.lit(1))), f"{store_dir}/unreadable_lines", "part", ["line_id"], ["line_id"])
