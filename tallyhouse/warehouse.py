"""Warehouse storage locations: a root directory and one catalog database per layer."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from tallyhouse.jvm import resolve_hadoop_path
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import Table

TableKind = TypeVar("TableKind", bound=Table)


@dataclass
class Warehouse:
    """``staging`` holds loaded rows, ``core`` the dimensions, ``mart`` the fact table and reports,
    and ``audit`` the job log. ``root`` must be accessible from every executor.
    """

    spark: SparkSession
    root: str
    staging: str = "staging"
    core: str = "core_layer"
    mart: str = "data_mart_layer"
    audit: str = "etl"

    def __post_init__(self) -> None:
        # The catalog and file writers would resolve a relative path against different directories.
        self.root = resolve_hadoop_path(self.spark, self.root)[1].toString()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, uniquely named warehouse whose files last until the application ends."""
        unique_id = uuid.uuid4().hex[:12]
        databases = (
            f"tmp_{unique_id}_{layer}"
            for layer in (cls.staging, cls.core, cls.mart, cls.audit)
        )
        return cls(spark, create_scratch_folder(spark), *databases)

    def table(
        self, table_cls: type[TableKind], layer: str, name: str, **kwargs
    ) -> TableKind:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        return table_cls(self.spark, layer, name, f"{self.root}/{layer}", **kwargs)
