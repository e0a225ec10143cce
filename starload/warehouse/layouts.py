"""Table partitioning schemes that let a change rewrite only the affected partitions.

Tables are partitioned by ``PARTITION_COLUMN``, which the warehouse populates on every write and
hides on every read. The layout is fixed when the table is created.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from starload.functions.names import column

PARTITION_COLUMN = "STARLOAD_PART"
BATCHES_PER_PARTITION_CONF = "spark.starload.batchesPerPart"
KEY_PARTITIONS_CONF = "spark.starload.keyParts"

_KEY_RANGE_SIZE = 1 << 16


@dataclass(frozen=True)
class Layout:
    """Partitioning of a column by ranges of ``width`` values, or by hash if ``width`` is unset.

    Ranges or hashes are distributed over ``count`` partitions. Without a ``count``, each range
    gets its own partition.
    """

    column: str
    width: int | None = None
    count: int | None = None

    @classmethod
    def by_batch(cls, spark: SparkSession, column_name: str) -> "Layout":
        """Create a fact table layout in which consecutive batches share a partition."""
        return cls(
            column_name, width=int(spark.conf.get(BATCHES_PER_PARTITION_CONF, "10000"))
        )

    @classmethod
    def by_key(cls, df: DataFrame, key: str) -> "Layout":
        """Create a layout for upserts by key. Adjacent integer keys share a partition."""
        is_integral = isinstance(
            df.select(column(key)).schema[0].dataType, IntegralType
        )
        num_partitions = int(df.sparkSession.conf.get(KEY_PARTITIONS_CONF, "16"))
        return cls(
            key.upper(), _KEY_RANGE_SIZE if is_integral else None, num_partitions
        )

    def part(self, value: Column | None = None) -> Column:
        """Return the partition expression for ``value``, which defaults to the layout's column."""
        value = column(self.column) if value is None else value
        partition = (
            call_function("div", value, lit(self.width))
            if self.width
            else xxhash64(value)
        )
        return coalesce(
            pmod(partition, lit(self.count)) if self.count else partition, lit(0)
        )
