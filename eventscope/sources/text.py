"""Raw text files as line tables: one row per line with its arrival position.

Lines keep their text exactly (Spark's text reader splits at LF, CR LF and CR). In batch ``seq`` comes
from ``monotonically_increasing_id``, which is unique and rises with the position of a line within the
files as they are listed, so it serves as the arrival order of a file set read in order. To follow a
folder in which files keep appearing, see ``eventscope.streaming.landing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.sources.tables import spread


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder or file of text to ``seq, line`` for the line parsers."""
    lines = spark.read.text(path)
    return spread(lines.select(F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line")))
