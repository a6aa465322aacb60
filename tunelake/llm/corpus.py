"""Read a corpus: documents and related tables stored as Parquet in one directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    - `documents`: doc_id, text, source
    - `labels`: doc_id, toxic
    - `benchmark`: item_id, text
    - `pages`: page_id, url, html
    - `conversations`: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
