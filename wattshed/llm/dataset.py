"""Schemas and reader for a dataset's text tables, stored in its folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.schemas import BIGINT, INT, STRING, struct
from wattshed.sources.dataset import table_path

TEXT_TABLE_SCHEMAS = {
    "documents": struct(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
    "pages": struct(page_id=BIGINT, url=STRING, html=STRING),
    "benchmark": struct(item_id=BIGINT, text=STRING),
    "labels": struct(doc_id=BIGINT, quality=INT, toxic=INT),
    "conversations": struct(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING),
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table and cast it to its declared schema, dropping any extra columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(
        [df[field.name].cast(field.dataType) for field in TEXT_TABLE_SCHEMAS[name]]
    )
