"""Py4J wrappers for JVM-only Spark features. No other module accesses PySpark internals."""

from __future__ import annotations

import re
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file and return its URI. Fails if the file already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    overwrite = False
    stream = file_system.create(path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()
    return path.toUri().toString()


def literal_path(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob like ``*/a?``. The folder need not exist."""
    file_system, path = resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def list_partition_locations(
    spark: SparkSession, table: str
) -> list[tuple[dict[str, str], str]]:
    """Return each partition's spec and location from the catalog, without listing files."""
    session_state = spark._jsparkSession.sessionState()
    table_id = session_state.sqlParser().parseTableIdentifier(table)
    jvm = spark._jvm
    path_class = jvm.org.apache.hadoop.fs.Path
    partitions = (
        session_state.catalog()
        .listPartitions(table_id, jvm.scala.Option.empty())
        .iterator()
    )
    locations = []
    while partitions.hasNext():
        partition = partitions.next()
        spec = dict(
            pair.split(" -> ") for pair in partition.spec().mkString("\n").split("\n")
        )
        locations.append((spec, path_class(partition.location()).toString()))
    return locations


def list_table_locations(spark: SparkSession, table: str) -> list[str]:
    """Return the catalog locations of a table and its partitions, or an empty list for a view."""
    session_state = spark._jsparkSession.sessionState()
    metadata = session_state.catalog().getTableMetadata(
        session_state.sqlParser().parseTableIdentifier(table)
    )
    if metadata.storage().locationUri().isEmpty():
        return []
    partitions = (
        []
        if metadata.partitionColumnNames().isEmpty()
        else list_partition_locations(spark, table)
    )
    table_location = spark._jvm.org.apache.hadoop.fs.Path(
        metadata.location()
    ).toString()
    return [table_location, *(location for _, location in partitions)]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the list to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the per-process memory budget, in bytes, for broadcasting one table of known size.

    The budget is 1/8 of the smallest heap, capped at 512 MiB, or 0 if auto-broadcast is disabled.
    """
    if spark._jconf.autoBroadcastJoinThreshold() < 0:
        return 0
    sc = spark._jsc.sc()
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not sc.isLocal():
        heap_bytes = min(
            heap_bytes, sc.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20
        )
    return min(heap_bytes // 8, 512 * 2**20)


def open_jdbc_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    """Open a ``java.sql.Connection`` with the JDBC jars that Spark itself uses."""
    jvm = spark._jvm
    if "driver" in properties:
        registry = jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        registry.register(properties["driver"])
    java_properties = jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return jvm.java.sql.DriverManager.getConnection(url, java_properties)
