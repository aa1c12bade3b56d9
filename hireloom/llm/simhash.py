"""Near-duplicate detection with SimHash (Charikar, 2002) and a hierarchical index in Gray code order.

1. Fingerprints are deduplicated, so any number of exact duplicates becomes a single entry.
2. The 64 bits are split into more blocks than the maximum Hamming distance, so two similar fingerprints
   match exactly on some combination of blocks. Each combination gets its own table, sorted by those bits
   (the key) and then by Gray rank.
3. The sorted tables are split into pages of bounded size, and each page is searched as a ``gray_tree``.
   When a key spans several pages, the pages act as the tree's top-level nodes: page pairs that can't be
   pruned by their common bit patterns are searched against each other, distributed across all tasks.
4. Each search returns a spanning forest instead of all matching pairs. The connected components of the
   combined forests are the duplicate clusters.

The search is exact: connectivity is fully preserved and candidates are never capped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from hireloom.llm import gray_tree
from hireloom.llm.batches import MEBIBYTE, Batches, map_texts, iter_text_chunks
from hireloom.operators.components import with_cluster_totals
from hireloom.operators.dedupe import keep_first
from hireloom.operators.lookup import Lookup
from hireloom.session import task_count
from hireloom.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PAGE_SIZE = 10_000

_HASH_SEED = 42

# Use more tables with longer keys once random fingerprints would exceed this many entries per key.
_USUAL_RUN = 1024
_MAX_TABLES = 64

# Each task sorts about this many table entries and writes their pages to one file.
_ENTRIES_PER_TASK = 2_000_000

_PAGE_SCHEMA = pa.schema(
    dict.fromkeys(["key_bits", "key", "first", "mask", "pattern"], pa.int64())
    | {"fingerprints": pa.binary()}
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes, counting repeated shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle, and a null or blank text has the fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(text, lambda: kernel, "bigint", 4 * MEBIBYTE)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id, text_hash, fingerprint`` and connected component; other columns are ignored.

    Rows are connected when the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the component's minimum ``doc_id`` (null only if all its ids are null),
    ``component_key`` its minimum fingerprint and ``component_size`` its row count. Identical rows are
    treated like any other duplicates, and all empty texts are duplicates of each other.
    """
    hash_cols = F.xxhash64("text").alias("text_hash"), fingerprint(
        "text", shingle_words
    ).alias("fingerprint")
    rows = materialize(docs.select("doc_id", *hash_cols))
    edges = build_similarity_edges(rows, max_distance, page_size)
    min_aggs = F.min("doc_id").alias("least_id"), F.min("fingerprint").alias(
        "least_fingerprint"
    )
    return with_cluster_totals(
        rows.withColumn("node", F.col("fingerprint")), edges, *min_aggs
    ).selectExpr(
        *rows.columns,
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(least_fingerprint, fingerprint) AS component_key",
        "cluster_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the lowest ``doc_id``, preserving all columns."""
    row_key = ["doc_id", "text_hash"]
    duplicates = find_near_duplicates(docs, shingle_words, max_distance).where(
        "component_size > 1"
    )
    components = Lookup(
        materialize(duplicates.select(*row_key, "component_key").distinct()),
        row_key,
        nulls_match=True,
    )
    keyed_rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    joined = components.join(keyed_rows, spread_by="text_hash")
    deduped = keep_first(
        joined.where("component_key IS NOT NULL"),
        ["component_key"],
        [F.isnull("doc_id"), *row_key],
    )
    return joined.where("component_key IS NULL").union(deduped).select("row.*")


def build_similarity_edges(
    rows: DataFrame, max_distance: int = MAX_DISTANCE, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return fingerprint edges ``left, right`` with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    tables = _build_sorted_tables(
        materialize(rows.select("fingerprint").dropna().distinct()), max_distance
    )
    pages = materialize(
        tables.mapInArrow(
            partial(_split_into_pages, page_size), from_arrow_schema(_PAGE_SCHEMA)
        )
    )
    within_pages = pages.selectExpr(
        "key_bits", "fingerprints", "binary(NULL) AS others"
    )
    searches = within_pages.union(_find_candidate_page_pairs(pages, max_distance))
    return searches.mapInArrow(
        partial(_search_pages, max_distance), "left bigint, right bigint"
    ).distinct()


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, word_count = [], 0
    for chunk_words in map(bytes.split, iter_text_chunks(text)):
        words, word_count = words[
            max(len(words) - size + 1, 0) :
        ] + chunk_words, word_count + len(chunk_words)
        yield map(
            b" ".join, zip(*(words[start:] for start in range(size)), strict=False)
        )
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def _build_sorted_tables(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``key_bits, key, fingerprint``, range-partitioned and sorted by table, key and Gray rank.

    The partition count scales with the number of entries. The fingerprint and key can be derived from
    the rank, so only the rank and the table's key mask are shuffled.
    """
    count = distinct_df.count()
    key_masks = _choose_key_masks(max_distance, count)
    num_partitions = max(
        ceil(count * len(key_masks) / _ENTRIES_PER_TASK),
        distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    fingerprint_col = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    key = fingerprint_col.bitwiseAND(F.col("key_bits"))
    return (
        _with_gray_rank(distinct_df)
        .select(
            F.explode(F.lit(key_masks).cast("array<bigint>")).alias("key_bits"), "rank"
        )
        .repartitionByRange(num_partitions, "key_bits", key, "rank")
        .sortWithinPartitions("key_bits", key, "rank")
        .select("key_bits", key.alias("key"), fingerprint_col.alias("fingerprint"))
    )


def _with_gray_rank(rows: DataFrame) -> DataFrame:
    """Add ``rank``, the fingerprint's position in Gray code order, as a prefix XOR from the most significant bit."""
    rows = rows.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return rows


def _choose_key_masks(max_distance: int, fingerprints: int) -> list[int]:
    """Return each table's key mask as a signed 64-bit integer.

    Every pair within ``max_distance`` matches under at least one mask, regardless of the number of tables.
    """
    num_blocks = max_distance + 1
    while (
        fingerprints >> 64 * (num_blocks - max_distance) // num_blocks > _USUAL_RUN
        and comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    return [
        (sum(masks) + 2**63) % 2**64 - 2**63
        for masks in combinations(block_masks, num_blocks - max_distance)
    ]


def _split_into_pages(page_size: int, batches: Batches) -> Batches:
    """Split sorted entries into pages.

    The first and last key of a slice may continue in another slice, so each gets its own page with ``key`` set.
    """
    for entries in (
        batch[i : i + page_size]
        for batch in batches
        for i in range(0, len(batch), page_size)
    ):
        key_bits, keys, fingerprints = (
            entries[name].to_numpy() for name in ("key_bits", "key", "fingerprint")
        )
        table_starts = np.flatnonzero(key_bits[1:] != key_bits[:-1]) + 1
        run_starts = np.union1d(table_starts, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        pages = []
        for start, end in pairwise(
            sorted({0, *run_starts[:1], *table_starts, *run_starts[-1:], len(entries)})
        ):
            page = fingerprints[start:end]
            common_ones = np.bitwise_and.reduce(page)
            common_zeros = np.bitwise_and.reduce(~page)
            key = keys[start] if start == 0 or end == len(entries) else None
            pages.append(
                (
                    key_bits[start],
                    key,
                    page[0],
                    common_ones | common_zeros,
                    common_ones,
                    page.tobytes(),
                )
            )
        yield pa.record_batch(list(zip(*pages, strict=True)), schema=_PAGE_SCHEMA)


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of pages with the same key that may contain a match, comparing only their masks and patterns."""
    keyed_pages = pages.where("key IS NOT NULL")
    nodes = keyed_pages.drop("fingerprints")
    join_condition = F.expr(
        "a.key_bits = b.key_bits AND a.key = b.key AND a.first < b.first"
        f" AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
    )
    return (
        nodes.alias("a")
        .join(nodes.alias("b"), join_condition)
        .selectExpr("a.key_bits", "a.first", "b.first AS other")
        .join(
            keyed_pages.select("key_bits", "first", "fingerprints"),
            ["key_bits", "first"],
        )
        .join(
            keyed_pages.selectExpr(
                "key_bits", "first AS other", "fingerprints AS others"
            ),
            ["key_bits", "other"],
        )
        .repartition(task_count(pages.sparkSession), "key_bits", "first", "other")
        .select("key_bits", "fingerprints", "others")
    )


def _search_pages(max_distance: int, batches: Batches) -> Batches:
    for search in (row for batch in batches for row in batch.to_pylist()):
        page = np.frombuffer(search["fingerprints"], np.uint64)
        other_page = (
            np.frombuffer(search["others"], np.uint64) if search["others"] else page
        )
        left, right = gray_tree.find_spanning_edges(
            page, other_page, max_distance, search["key_bits"] % 2**64
        )
        if len(left):
            yield pa.record_batch(
                {"left": left.view(np.int64), "right": right.view(np.int64)}
            )
