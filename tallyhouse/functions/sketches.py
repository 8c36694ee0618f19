"""Two-stage aggregation for sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_NUM_MERGE_BUCKETS = 256


def merge_bucket() -> Column:
    """Return a grouping key that distributes input partitions across a fixed number of buckets.

    Each scan task produces a partial sketch. Merging within buckets first avoids sending every
    partial sketch of a large scan to a single task.
    """
    return expr(f"spark_partition_id() % {_NUM_MERGE_BUCKETS} AS lane")
