"""Catalog tables, truncate-and-reload, published views and CSV exports.

Tables are Parquet tables in a database of the session catalog. Reloading
replaces a table's contents (``INSERT OVERWRITE``), so running a load twice
never duplicates rows. Exports are CSV tables of their own. Every table has a
fixed folder below its database's, so a later session, which may start with
an empty catalog, replaces the files of an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback import schemas

MODEL_INPUTS = {"scenarios": schemas.SCENARIOS, "fees": schemas.FEES, "periods": schemas.PERIODS}

#: Blanks around text stay, and a quote within text is doubled.
PLAIN_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}

#: Amounts of money compress far better with this than with Spark's default.
COMPRESSION = "zstd"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally at an explicit shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_folder(spark: SparkSession, database: str, name: str) -> str:
    """The fixed folder of a table, whether it exists yet or not."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType) -> str:
    """Create a typed Parquet table if it does not exist; returns its qualified name."""
    qualified = f"`{database}`.`{name}`"
    folder = table_folder(spark, database, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION '{folder}'")
    return qualified


def save_table(
    df: DataFrame, database: str, name: str, file_format: str = "parquet", partition_by: Sequence[str] = (), **options: str
) -> str:
    """Write ``df`` in place of the table ``name`` of an earlier run; returns its qualified name."""
    qualified = f"`{database}`.`{name}`"
    folder = table_folder(df.sparkSession, database, name)
    if file_format == "parquet":
        options = {"compression": COMPRESSION} | options
    writer = df.write.format(file_format).options(path=folder, **options).mode("overwrite").partitionBy(*partition_by)
    writer.saveAsTable(qualified)
    return qualified


def replace_partitions(df: DataFrame, qualified: str) -> None:
    """Write ``df`` as the new contents of the partitions that it has rows for; the others are not touched.

    ``df`` may read the table itself, since Spark moves the new files into place at the end.
    """
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        reload_table(df, qualified)
    finally:
        spark.conf.set(setting, before)


def reload_table(df: DataFrame, qualified: str) -> None:
    """Replace the table's contents with ``df``; never appends."""
    table_columns = df.sparkSession.table(qualified).columns
    df.select(*table_columns).write.insertInto(qualified, overwrite=True)


def reload_model_inputs(
    spark: SparkSession, database: str, inputs: dict[str, DataFrame], location: str | None = None
) -> dict[str, str]:
    """Create the database and the three typed input tables if missing, then reload each."""
    create_database(spark, database, location)
    names = {}
    for name, schema in MODEL_INPUTS.items():
        qualified = create_table(spark, database, name, schema)
        reload_table(inputs[name], qualified)
        names[name] = qualified
    return names


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table_name, n_rows`` for named catalog tables."""
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, qualified in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_views(views: dict[str, DataFrame]) -> DataFrame:
    """Publish each DataFrame as a temporary view (replacing it) and report its row count."""
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        spark = df.sparkSession
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view_name"), "n_rows")
        )
    return reduce(DataFrame.unionByName, counts)


def export_csv(df: DataFrame, database: str, name: str, sort_keys: list[str]) -> str:
    """Write ``df`` as a headed CSV table, rows sorted across files in name order.

    The global sort range-partitions the rows, and Spark numbers the output
    files in partition order, so reading the files in name order gives the
    rows in key order. Overwriting the table replaces the previous export.
    Returns the table's qualified name.
    """
    return save_table(df.orderBy(*sort_keys), database, name, "csv", header="true", dateFormat="yyyy-MM-dd", **PLAIN_CSV)


def export_location(spark: SparkSession, qualified: str) -> str:
    """Folder holding an export table's files."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == F.lit("Location"))
    return detail.first()["data_type"]


def read_export(spark: SparkSession, qualified: str, schema: T.StructType) -> DataFrame:
    """The export's files read back as typed rows."""
    # Missing values are empty and empty texts are "", so no text may stand for null.
    options = {"header": "true", "nullValue": "\0", **PLAIN_CSV}
    return spark.read.schema(schema).options(**options).csv(export_location(spark, qualified))
