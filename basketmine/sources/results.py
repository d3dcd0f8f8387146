"""Readers and writers for counts, itemsets and rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from basketmine.functions.itemsets import format_itemset
from basketmine.sources import files
from basketmine.sources.scratch import read_materialized
from basketmine.sources.store import TableStore, is_store

FORMATS = ("parquet", "text")
_BYTE_ORDER_MARK = "\ufeff"
_COUNT_COLUMNS = [("token", "string"), ("freq", "bigint")]


def write_counts(
    counts: DataFrame, path: str, single_file: bool = False, overwrite: bool = False
) -> str:
    """Write ``(token, freq)`` as unquoted ``token<TAB>count`` lines and return the output folder.

    Lines are sorted by token in UTF-8 byte order across all files. ``path`` must not exist unless
    ``overwrite`` is set, in which case it is a ``TableStore`` whose counts are replaced on each call.
    """
    lines = format_count_lines(counts, single_file)
    if not overwrite:
        files.require_path_absent(counts.sparkSession, path)
        lines.write.text(path)
        return path
    with TableStore(counts.sparkSession, path).change() as store:
        store.replace("counts", lines, format="text")
    return store.folders("counts")[0]


def format_count_lines(counts: DataFrame, single_file: bool = False) -> DataFrame:
    """Format counts as the sorted, tab-separated lines written by ``write_counts``."""
    sorted_counts = (
        counts.repartition(1).sortWithinPartitions("token")
        if single_file
        else counts.orderBy("token")
    )
    return _to_lines(sorted_counts.select("token", "freq"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ``(token, freq)`` rows written to ``path`` by ``write_counts``."""
    lines = (
        TableStore(spark, path).read("counts")
        if is_store(spark, path)
        else spark.read.text(path)
    )
    return _from_lines(lines, _COUNT_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table to a new path and return a DataFrame backed by the written files."""
    files.require_path_absent(df.sparkSession, path)
    df.write.parquet(path)
    return read_materialized(df.sparkSession, df.schema, path)


def open_results(spark: SparkSession, path: str, overwrite: bool = False) -> TableStore:
    """Open a job's result store. ``path`` must not exist unless ``overwrite`` is set."""
    if not overwrite:
        files.require_path_absent(spark, path)
    return TableStore(spark, path)


def write_results(
    store: TableStore, name: str, df: DataFrame, format: str = "parquet", sep: str = ","
) -> None:
    """Overwrite a result table as Parquet or unquoted tab-separated text.

    Text output has no header and joins itemset elements with ``sep``. Values containing tabs or line
    breaks cannot be represented as text, so they fail the write instead of misaligning the columns.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
    text_schemas = store.properties.setdefault("text_columns", {})
    if format == "parquet":
        text_schemas.pop(name, None)
        store.replace(name, df)
        return
    flat_df = _as_text_fields(df, sep)
    text_schemas[name] = flat_df.dtypes
    store.replace(name, _to_lines(flat_df), format="text")


def format_result_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Format results as the tab-separated lines written by ``write_results`` in text format."""
    return _to_lines(_as_text_fields(df, sep))


def read_results(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a job's result table. Itemsets written as text are returned as strings."""
    store = TableStore(spark, path)
    dtypes = store.properties.get("text_columns", {}).get(name)
    return _from_lines(store.read(name), dtypes) if dtypes else store.read(name)


def _as_text_fields(df: DataFrame, sep: str) -> DataFrame:
    return df.select(
        [_as_text_field(field, sep).alias(field.name) for field in df.schema]
    )


def _as_text_field(field: StructField, sep: str) -> Column:
    is_array = isinstance(field.dataType, ArrayType)
    value = format_itemset(field.name, sep) if is_array else col(field.name)
    if not is_array and field.dataType.typeName() != "string":
        return value
    delimiter_error = raise_error(
        f"{field.name} holds a tab or a line end; write it as Parquet"
    )
    return when(value.rlike(r"[\t\r\n]"), delimiter_error).otherwise(value)


def _to_lines(df: DataFrame) -> DataFrame:
    line = concat_ws(
        "\t", *(coalesce(col(name).cast("string"), lit("")) for name in df.columns)
    )
    # Readers strip a byte order mark (BOM) at the start of a file, so add a second if the data starts with one.
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    bom_prefix = when(
        is_first_in_partition & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    return df.select(concat_ws("", bom_prefix, line).alias("value"))


def _from_lines(lines: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    fields = split("value", "\t")
    return lines.select(
        [
            fields[i].try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(dtypes)
        ]
    )
