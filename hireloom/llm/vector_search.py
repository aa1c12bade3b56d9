"""Exact top-k search by integer inner product over vector approximation files (VA-files).

Distance is the negated score, so ordering vectors by their distance lower bound is equivalent to ordering
them by their score upper bound. Each task indexes its own partition. A search writes the queries in
blocks, assigns each pair of query block and index file to a task, and merges the partial top-k results.
No vectors are broadcast, and only queries are shuffled.

Input rows are ``vec_id, vector``; other columns are ignored. Rows with a null id, vector or component are
skipped. Scores are clamped to the 64-bit range, and shorter vectors are treated as zero-padded. Duplicate
rows count as separate candidates but are deduplicated as queries, and different queries with the same id
share one ranking.
"""

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import approximation_file
from hireloom.llm.approximation_file import ApproximationFile
from hireloom.llm.batches import Batches, flatten_lists
from hireloom.operators.lookup import Lookup
from hireloom.operators.numbering import with_position
from hireloom.operators.ranking import top_k
from hireloom.session import task_count
from hireloom.storage import task_files
from hireloom.storage.files import make_folder, qualify_path
from hireloom.storage.scratch import materialize, scratch_folder
from hireloom.storage.table import Table

CELL_BITS = 6

# Target number of vector components per file. A search holds them in memory as two matrices of doubles.
FILE_COMPONENTS = 1 << 22

QUERIES_PER_BLOCK = 8192


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, clamped to a long. Null or non-finite values give null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class VectorIndex:
    """A folder of approximation files, with a manifest table listing the files of the last completed build."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str,
        cell_bits: int = CELL_BITS,
        file_components: int = FILE_COMPONENTS,
    ) -> "VectorIndex":
        """Index all valid rows, with ``2 ** cell_bits`` cells per dimension."""
        if not 1 <= cell_bits <= 8:
            raise ValueError("cell_bits must be from 1 to 8")
        index = cls(vectors.sparkSession, qualify_path(vectors.sparkSession, folder))
        make_folder(index.spark, index.folder)
        write_partition = partial(
            _write_files, index.folder, cell_bits, file_components
        )
        index._listing().replace(
            _filter_valid_vectors(vectors).mapInArrow(
                write_partition, "path string, vectors bigint"
            )
        )
        return index

    def files(self) -> DataFrame:
        return self._listing().read()

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_own_id: bool = True,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id, rank, vec_id, score``, breaking ties by lowest id."""
        queries = materialize(_filter_valid_vectors(queries).distinct())
        partitioned_queries = queries.repartition(
            max(math.ceil(queries.count() / queries_per_block), 1)
        )
        query_blocks = VectorIndex.build(
            partitioned_queries, scratch_folder(self.spark, "queries"), cell_bits=1
        )
        search_files = partial(_search_files, k, exclude_own_id)
        candidates = _plan_scans(query_blocks.files(), self.files()).mapInArrow(
            search_files, "query_id long, vec_id long, score long"
        )
        ranked = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _listing(self) -> Table:
        return Table(self.spark, f"{self.folder}/files")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return rows.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _plan_scans(query_files: DataFrame, index_files: DataFrame) -> DataFrame:
    """Return the Cartesian product of query block paths and index file paths, evenly partitioned."""
    spark = query_files.sparkSession
    blocks = with_position(
        query_files.selectExpr("path AS queries"), ["queries"], "block", start=0
    )
    files = with_position(
        index_files.selectExpr("path AS index"), ["index"], "file", start=0
    )
    file_count = files.count()
    scan_count = blocks.count() * file_count
    scans = spark.range(
        scan_count, numPartitions=max(min(scan_count, task_count(spark)), 1)
    )
    scans = scans.selectExpr(
        f"id DIV {max(file_count, 1)} AS block", f"id % {max(file_count, 1)} AS file"
    )
    return (
        Lookup(files, ["file"])
        .join(Lookup(blocks, ["block"]).join(scans))
        .select("queries", "index")
    )


def _write_files(
    folder: str, cell_bits: int, file_components: int, batches: Batches
) -> Batches:
    """Write vectors to files, grouped by length. File names are unique, so task retries are safe."""
    buffers: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush_buffers() -> Batches:
        while buffers:
            ids, vectors = map(np.concatenate, zip(*buffers.popitem()[1], strict=True))
            for rows in np.array_split(
                np.arange(len(ids)),
                np.clip(vectors.size // file_components, 1, len(ids)),
            ):
                path = f"{folder}/{uuid.uuid4().hex}.vaf"
                with task_files.create(path) as file:
                    approximation_file.write(file, ids[rows], vectors[rows], cell_bits)
                yield pa.record_batch({"path": [path], "vectors": [len(rows)]})

    for batch in batches:
        values, offsets = flatten_lists(batch["vector"])
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = (
                values[offsets[rows, None] + np.arange(length)]
                if length
                else np.zeros((len(rows), 1), np.int64)
            )
            buffers.setdefault(length, []).append(
                (batch["vec_id"].to_numpy()[rows], vectors)
            )
        if (
            sum(vectors.size for chunks in buffers.values() for _, vectors in chunks)
            >= file_components
        ):
            yield from flush_buffers()
    yield from flush_buffers()


def _search_files(k: int, exclude_own_id: bool, batches: Batches) -> Batches:
    for scan in (row for batch in batches for row in batch.to_pylist()):
        with task_files.open_random_access(scan["queries"]) as file:
            query_block = ApproximationFile(file)
            queries = query_block.exact(np.arange(len(query_block.ids)))
        with task_files.open_random_access(scan["index"]) as file:
            results = ApproximationFile(file).search(
                queries, k, query_block.ids if exclude_own_id else None
            )
            ids, scores = zip(*results, strict=True)
        query_ids = np.repeat(query_block.ids, [len(match_ids) for match_ids in ids])
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )
