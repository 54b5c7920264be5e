"""Table sinks: the ORC statistics table, quarantine folders and staged results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapwatch.session import new_run_folder, shared_root

STATISTICS_COLUMNS = ["window_end_ms", "host_ip", "traffic_consumed", "avg_packet_bytes"]

STATISTICS_DDL = """CREATE TABLE IF NOT EXISTS {table} (
  window_end_ms BIGINT,
  host_ip STRING,
  traffic_consumed BIGINT,
  avg_packet_bytes DOUBLE
) USING orc{location} TBLPROPERTIES ('{key}' = '{writer}')"""

# Table property that says who appends to a statistics table: "batch" or "stream".
WRITER_PROPERTY = "tapwatch.writer"


class TableOfOtherWriter(RuntimeError):
    """Batch jobs and streams can't share a statistics table."""


def default_table_location(spark: SparkSession, table: str, writer: str = "batch") -> str:
    """Folder of a table in the shared folder: the table outlives any one catalog."""
    folder = "tables" if writer == "batch" else "streamed-tables"
    return f"{shared_root(spark)}/{folder}/{table.replace('.', '/')}"


def create_statistics_table(spark: SparkSession, table: str, location: str | None = None,
                            writer: str = "batch") -> None:
    """Create the unpartitioned ORC statistics table when it does not exist yet.

    Tables in the session's default database get an explicit folder in the
    shared root, so a later session with a fresh catalog appends to the same
    files instead of failing on an existing managed location.

    Once a stream has written to a table, Spark lists only the stream's files,
    and rows that batch jobs appended would vanish.  So a table belongs to one
    kind of writer, with a folder of its own; the other gets an error.
    :func:`create_statistics_view` shows both.
    """
    if location is None and "." not in table:
        location = default_table_location(spark, table, writer)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(STATISTICS_DDL.format(table=table, location=where, key=WRITER_PROPERTY, writer=writer))
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    owner = properties.get(WRITER_PROPERTY, writer)
    if owner != writer:
        raise TableOfOtherWriter(f"{table} is written by {owner} jobs; give the {writer} job a table of its own")


def create_statistics_view(spark: SparkSession, view: str, batch_table: str, stream_table: str) -> None:
    """A view of all statistics: those of batch jobs and those of a stream."""
    create_statistics_table(spark, batch_table)
    create_statistics_table(spark, stream_table, writer="stream")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {batch_table} UNION ALL SELECT * FROM {stream_table}")


def append_statistics(spark: SparkSession, statistics: DataFrame, table: str,
                      location: str | None = None) -> None:
    """Append window rows by position, creating the table first when absent.

    ``insertInto`` only adds files; existing rows are never rewritten.
    """
    create_statistics_table(spark, table, location)
    statistics.select(*STATISTICS_COLUMNS).write.insertInto(table, overwrite=False)


def run_database(spark: SparkSession, purpose: str) -> str:
    """A new database in its own shared folder, so one run's tables start empty."""
    folder = new_run_folder(spark, purpose)
    name = "tapwatch_" + folder.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name


def stage(spark: SparkSession, df: DataFrame, purpose: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once to a new shared folder and return it read back.

    This cuts the lineage: later actions read the written files instead of
    recomputing the plan, and a lost executor only loses files that are
    already durable.
    """
    folder = new_run_folder(spark, purpose)
    df.write.format(fmt).save(folder)
    return spark.read.schema(df.schema).format(fmt).load(folder)


def write_quarantine(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Append set-aside rows to a quarantine folder for later inspection."""
    df.write.mode("append").format(fmt).save(folder)
