"""Storing and opening the four warehouse tables as Parquet folders.

A warehouse that grows by batches keeps a list of its finished loads beside the
tables, with the last key that each gave out.  The next load reads where to go on
from that list alone, and readers see only the batches that are on it, so a load
that stopped halfway stays out of sight until it is run again.  One load runs at
a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.operators.warehouse import (CUSTOMER_COLUMNS, INVOICE_COLUMNS, KEY_OF,
                                            LINE_ITEM_COLUMNS, VENDOR_COLUMNS)
from ledgerlens.sources.tables import read_if_exists

WAREHOUSE_COLUMNS = {"vendors": VENDOR_COLUMNS, "customers": CUSTOMER_COLUMNS,
                     "invoices": INVOICE_COLUMNS, "line_items": LINE_ITEM_COLUMNS}
BATCH_COLUMN = "load_batch"
FINISHED_LOADS = "finished_loads"


def write_warehouse(tables: dict[str, DataFrame], uri: str, mode: str = "overwrite") -> None:
    """Write each table under ``<uri>/<table>``; ``overwrite`` replaces an
    earlier warehouse, ``append`` adds to it."""
    for name, cols in WAREHOUSE_COLUMNS.items():
        tables[name].select(*cols).write.mode(mode).parquet(f"{uri.rstrip('/')}/{name}")


def write_warehouse_batch(tables: dict[str, DataFrame], uri: str, batch_id: str) -> None:
    """Write keyed tables as one finished load, ``load_batch=<batch_id>``."""
    spark = tables["line_items"].sparkSession
    store = batch_writer(spark, uri, batch_id)
    finish_batch(spark, uri, batch_id, {
        name: store(name, tables[name]).agg(F.max(key)).first()[0] for name, key in KEY_OF.items()})


def finish_batch(spark: SparkSession, uri: str, batch_id: str, last_keys: dict[str, int | None]) -> None:
    """Put a load on the list, with the largest key of each table (None: no rows)."""
    rows = [(batch_id, name, key, batch_id) for name, key in last_keys.items()]
    (spark.createDataFrame(rows, f"batch string, table_name string, last_key long, {BATCH_COLUMN} string")
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(f"{uri.rstrip('/')}/{FINISHED_LOADS}"))


def last_keys(spark: SparkSession, uri: str, batch_id: str) -> dict[str, int]:
    """Per table the largest key that loads other than ``batch_id`` gave out, 0 where
    there is none."""
    loads = read_if_exists(spark, f"{uri.rstrip('/')}/{FINISHED_LOADS}")
    if loads is None:
        loads = _list_stored_loads(spark, uri)
    if loads is None:
        return dict.fromkeys(KEY_OF, 0)
    found = loads.where(F.col("batch") != batch_id).groupBy("table_name").agg(F.max("last_key")).collect()
    return dict.fromkeys(KEY_OF, 0) | {name: key for name, key in found if key is not None}


def _list_stored_loads(spark: SparkSession, uri: str) -> DataFrame | None:
    """Make the list for a warehouse whose batches were written without one, by
    reading its keys once.  None if nothing is stored yet."""
    keys: dict[str, dict[str, int | None]] = {}
    for name, key in KEY_OF.items():
        if read_if_exists(spark, f"{uri.rstrip('/')}/{name}") is not None:
            table = _with_batches(spark, f"{uri.rstrip('/')}/{name}")
            for batch, last in table.groupBy(BATCH_COLUMN).agg(F.max(key)).collect():
                keys.setdefault(batch, {})[name] = last
    for batch, last in keys.items():
        finish_batch(spark, uri, batch, last)
    return read_if_exists(spark, f"{uri.rstrip('/')}/{FINISHED_LOADS}")


def _with_batches(spark: SparkSession, path: str) -> DataFrame:
    """A stored table whose batch names, if any, are text: '007' isn't 7."""
    schema = spark.read.parquet(path).schema
    return spark.read.schema(StructType([
        StructField(f.name, StringType() if f.name == BATCH_COLUMN else f.dataType) for f in schema])).parquet(path)


def table_writer(spark: SparkSession, uri: str, mode: str = "overwrite"):
    """``store(name, table)`` for ``load_tables``: write ``<uri>/<name>`` and
    return the stored table."""
    def store(name: str, table: DataFrame) -> DataFrame:
        path = f"{uri.rstrip('/')}/{name}"
        table.select(*WAREHOUSE_COLUMNS[name]).write.mode(mode).parquet(path)
        return spark.read.parquet(path)
    return store


def batch_writer(spark: SparkSession, uri: str, batch_id: str):
    """``store(name, table)`` writing one load as partition
    ``load_batch=<batch_id>`` (dynamic partition overwrite, so a rerun
    replaces only its own batch) and returning that batch's stored rows."""
    def store(name: str, table: DataFrame) -> DataFrame:
        path = f"{uri.rstrip('/')}/{name}"
        (table.select(*WAREHOUSE_COLUMNS[name]).withColumn(BATCH_COLUMN, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))
        return (_with_batches(spark, path).where(F.col(BATCH_COLUMN) == batch_id)
                .select(*WAREHOUSE_COLUMNS[name]))
    return store


def read_warehouse(spark: SparkSession, uri: str, register: bool = True) -> dict[str, DataFrame]:
    """Open the stored tables and register them as temporary views named
    vendors, customers, invoices and line_items for SQL."""
    loads = read_if_exists(spark, f"{uri.rstrip('/')}/{FINISHED_LOADS}")
    finished = None if loads is None else [r[0] for r in loads.select("batch").distinct().collect()]
    out = {}
    for name in WAREHOUSE_COLUMNS:
        df = _with_batches(spark, f"{uri.rstrip('/')}/{name}")
        if finished is not None and BATCH_COLUMN in df.columns:
            df = df.where(F.col(BATCH_COLUMN).isin(finished))
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
