"""Schemas and readers for the retail tables, each stored as ``NAME.parquet`` in one data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketmine.sources.scratch import read_materialized

SCHEMAS = {
    "receipt_lines": (
        "receipt_id bigint, line_no int, sku string, quantity int, amount_cents int,"
        " sent_at timestamp"
    ),
    "receipts": (
        "receipt_id bigint, store_id bigint, shopper_id bigint, bought_at timestamp,"
        " sent_at timestamp"
    ),
    "carts": (
        "cart_id bigint, shopper_id bigint, skus array<string>, trip_kind string,"
        " ordered_at timestamp, sent_at timestamp"
    ),
    "cart_changes": (
        "change_id bigint, cart_id bigint, is_cancel boolean, skus array<string>,"
        " changed_at timestamp, sent_at timestamp"
    ),
    "basket_lines": "line_id bigint, file_name string, line_text string",
    "basket_exports": "export_id bigint, line_text string",
    "text_lines": "line_id bigint, file_name string, line_text string, landed_at timestamp",
    "raw_files": "file_id bigint, file_name string, file_bytes binary",
    "watch_sets": "watch_id bigint, skus array<string>, team string",
    "products": "sku string, product_name string, brand string, category_id bigint, price_cents int",
    "categories": "category_id bigint, parent_id bigint, category_name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_as(spark, table_path(data_dir, name), name)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema for ``name``, or infer the schema if none is declared."""
    return read_materialized(
        spark, SCHEMAS.get(name) or spark.read.parquet(path).schema, path
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a retail table from the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def from_rows(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Spark task to read."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_types)}
    )
    return spark.createDataFrame(table, ", ".join(map(" ".join, column_types.items())))


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the input has {df.columns}")


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column in the DDL schema, with matching types."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    require_columns(df, *expected)
    mismatches = [
        f"{name} is {actual}, not {expected[name]}"
        for name, actual in df.dtypes
        if expected.get(name, actual) != actual
    ]
    if mismatches:
        raise ValueError(f"wrong column types: {'; '.join(mismatches)}")
