"""The six input tables, each stored in the data directory as a ``<name>.parquet`` file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.sources import schemas

# Maximum micro-batch size when a stream processes a backlog.
BATCH_BYTES = 256 * 1024**3

# By default a file stream skips files over a week older than the newest it has seen, such as backfilled files.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for work that costs far more per row than a shuffle, such as parsing.

        Spark sizes tasks by compressed bytes and can't split a row group, so a small table with few row
        groups would use only a few cores. Such tables are repartitioned; others are returned unchanged.
        """
        df = self.read(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = df.rdd.getNumPartitions()
        if num_cores / 2 <= num_partitions <= num_cores:
            num_partitions = df.select(F.spark_partition_id()).distinct().count()
        return df.repartition(num_cores) if num_partitions < num_cores / 2 else df

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the table's existing and new files, regardless of file age."""
        # A file stream rejects a plain path to a single file, but accepts a glob that matches it.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.parquet(pattern)


SEARCH_RUNS = Dataset("search_runs", schemas.SEARCH_RUNS)
API_REPLIES = Dataset("api_replies", schemas.API_REPLIES)
LANDING_FILES = Dataset("landing_files", schemas.LANDING_FILES)
RAW_POSTINGS = Dataset("raw_postings", schemas.RAW_POSTINGS)
MIRROR_POSTINGS = Dataset("mirror_postings", schemas.MIRROR_POSTINGS)
POSTING_FEED = Dataset("posting_feed", schemas.POSTING_FEED)
