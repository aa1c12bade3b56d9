"""Size thresholds for choosing between a low-overhead plan and a scalable one. They never affect results.

Each is a Spark configuration property and can be tuned per cluster with ``--conf``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = Limit("spark.hireloom.broadcastBytes", 64 * 1024 * 1024)

# A key with more rows than this is treated as skewed and sharded across tasks.
ROWS_PER_SHARD = Limit("spark.hireloom.rowsPerShard", 100_000)

# Distributed graph contraction continues until at most this many edges remain.
EDGES_PER_TASK = Limit("spark.hireloom.edgesPerTask", 500_000)
