"""The landing zone: one folder per run, containing one multi-line JSON file per search."""

import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from hireloom.session import session_settings, task_count
from hireloom.sources import landing_tasks
from hireloom.sources.datasets import UNLIMITED_FILE_AGE
from hireloom.storage.files import make_folder, qualify_path, require_path
from hireloom.storage.scratch import scratch_folder

# Serialize these functions with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(landing_tasks)

_LISTING_SCHEMA = "stored_path string, modified bigint"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class LandingFolder:
    """Reads and writes rows of ``file_path`` (``<run_id>/<file name>``) and ``content`` as files.

    Reads use Spark's file sources with the session's storage settings. Spark's writers can't set file names and
    its readers skip empty files, which a load must report, so custom tasks write files and list the empty ones.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*.json"):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.pattern = pattern
        self._root = re.sub(r"^\w+:(//[^/]*)?", "", self.path).rstrip("/")

    @classmethod
    def unpack(cls, archive_df: DataFrame, path: str | None = None) -> "LandingFolder":
        """Extract an archive table, one file per row, to ``path`` or a new scratch folder."""
        spark = archive_df.sparkSession
        folder = cls(spark, path or scratch_folder(spark, "landing"), pattern="*")
        folder.write(archive_df.select("file_path", "content")).write.format(
            "noop"
        ).mode("append").save()
        return folder

    def write(self, files_df: DataFrame) -> DataFrame:
        """Lazily write or overwrite one file per row, returning all columns except ``content``.

        Files are written when the result is evaluated. Rows with null content produce no file.
        """
        make_folder(self.spark, self.path)
        return files_df.mapInArrow(
            partial(landing_tasks.write_files, self.path),
            files_df.drop("content").schema,
        )

    def read(self) -> DataFrame:
        """Read each file as a row of ``file_path, run_id, file_name, landed_at, content``."""
        require_path(self.spark, self.path)
        # Limit listing parallelism: run folders are small, and by default each would get its own task.
        with session_settings(
            self.spark, {_LISTING_TASKS: str(task_count(self.spark))}
        ):
            reader = self.spark.read.format("binaryFile")
            files_df = reader.load(
                self.path, recursiveFileLookup=True, pathGlobFilter=self.pattern
            )
        return self._located(files_df.filter("length > 0"), "content").union(
            self.empty_files()
        )

    def empty_files(self) -> DataFrame:
        """Return zero-byte files with the same schema as ``read``. Run folders are listed in parallel."""
        find_empty = partial(landing_tasks.find_empty_files, self.path, self.pattern)
        root_df = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS stored_path", "bigint(NULL) AS modified"
        )
        runs_df = root_df.mapInArrow(
            partial(find_empty, False), _LISTING_SCHEMA
        ).repartition(task_count(self.spark), "stored_path")
        return _with_file_metadata(
            runs_df.mapInArrow(partial(find_empty, True), _LISTING_SCHEMA).selectExpr(
                "*", "'' AS content"
            )
        )

    def stream(self, max_files_per_trigger: int = 100_000) -> DataFrame:
        """Stream files with the same schema as ``read``. Spark processes each path once and skips empty files."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
        )
        files_df = reader.text(
            self.path,
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter=self.pattern,
        )
        return self._located(files_df, "value")

    def _located(self, files_df: DataFrame, content_col: str) -> DataFrame:
        absolute_path = _percent_decode_sql(
            r"regexp_replace(_metadata.file_path, r'^\w+:(//[^/]*)?', '')"
        )
        return _with_file_metadata(
            files_df.selectExpr(
                f"substr({absolute_path}, {len(self._root) + 2}) AS stored_path",
                "unix_micros(_metadata.file_modification_time) AS modified",
                f"{content_col} AS content",
            )
        )


def _percent_decode_sql(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    file_path = _percent_decode_sql(
        f"replace(stored_path, '{landing_tasks.CONTINUATION_MARKER}')"
    )
    return files_df.selectExpr("*", f"{file_path} AS file_path").selectExpr(
        "file_path",
        r"try_cast(regexp_extract(file_path, r'^(-?\d+)/') AS bigint) AS run_id",
        r"regexp_replace(file_path, r'^-?\d+/', '') AS file_name",
        "timestampadd(MICROSECOND, modified, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS landed_at",
        "string(content) AS content",
    )
