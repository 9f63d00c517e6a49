"""JSON export of results under display names, as a front end reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Display names the front end expects for common result columns: episode,
# number of comments, average length, and the name/value pairs of word clouds.
DISPLAY_NAMES = {
    "episode": "集数",
    "n_comments": "弹幕数量",
    "avg_length": "平均长度",
    "word": "name",
    "n": "value",
}


def export_json(df: DataFrame, path: str, names: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Writes ``df`` as JSON lines with columns renamed to display names.

    Each task writes its own part file; nothing is gathered on the driver.
    """
    mapping = {k: v for k, v in (names or DISPLAY_NAMES).items() if k in df.columns}
    df.withColumnsRenamed(mapping).write.mode(mode).option("ignoreNullFields", False).json(path)


def read_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("encoding", "UTF-8")
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
