"""Document fingerprinting with bottom-k sketches of word shingles, using built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes (Broder, "On the resemblance and
containment of documents", 1997). It is a uniform sample of the shingles, and sketches can be merged to
obtain the sketch of a union. Estimates are exact for fewer than ``k`` shingles, and otherwise have a
relative error of about ``1 / sqrt(k)``.

Text is lowercased and split on ASCII whitespace. A text shorter than the shingle size yields a single
shingle. Null or blank text yields an empty sketch, and a null sketch is treated as empty.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import text_or_empty
from hireloom.operators.ranking import top_k


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches. Only sketches with the same ``k`` and ``shingle_words`` are comparable.

    Long texts are sketched in chunks of ``part_shingles`` shingles and then merged, which doesn't affect the result.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, sketch, distinct_shingles`` for every row, including duplicates, without a shuffle."""
        sketches_df = docs.select("doc_id", self.sketch("text").alias("sketch"))
        return sketches_df.withColumn(
            "distinct_shingles", self.distinct_shingles("sketch")
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full text."""
        return _evaluate_once(
            F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"\S+"), 0),
            self._sketch_words,
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Merge sketches into the sketch of the union of their shingles."""
        return self._least(F.concat(*map(_or_empty, sketches)))

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one merged ``sketch`` per group, such as a book or a source. Null keys form their own group.

        Hashes are exploded into rows and reduced with a multi-stage top-k, so groups can be arbitrarily large.
        """
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
        ).distinct()
        bottom_k_df = top_k(
            hashes_df, ["key"], [F.asc_nulls_last("hash")], self.k, "place"
        )
        return (
            bottom_k_df.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
            .select("key.*", "sketch")
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
        union = self.merge(left, right)
        intersection = F.array_intersect(_or_empty(left), _or_empty(right))
        return _evaluate_once(
            union, lambda sample: _overlap_ratio(sample, intersection)
        )

    def containment(self, inner: Column | str, outer: Column | str) -> Column:
        """Estimate the fraction of shingles in ``inner`` that are also in ``outer``. Returns 1 if ``inner`` is empty.

        Returns null if ``outer`` is so much longer that its k-th hash is below the smallest hash of ``inner``.
        """
        inner, outer = _or_empty(inner), _or_empty(outer)
        comparable_hashes = F.filter(
            inner, lambda value: value <= F.coalesce(F.get(outer, self.k - 1), value)
        )
        return _evaluate_once(
            comparable_hashes,
            lambda sample: F.when(
                (F.size(sample) > 0) | (F.size(inner) == 0),
                _overlap_ratio(sample, outer),
            ),
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Estimate the distinct shingle count from the fraction of the hash range that the sketch covers."""
        sketch = _or_empty(sketch)
        range_fraction = F.get(sketch, self.k - 1).cast("double") / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), range_fraction),
            F.size(sketch).cast("double"),
        )

    def _sketch_words(self, words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))

        def sketch_chunk(chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + (self.part_shingles - 1), num_shingles),
            )
            return self._least(
                F.transform(
                    starts,
                    lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
                )
            )

        chunk_sketches = F.transform(
            F.sequence(F.lit(1), num_shingles, F.lit(self.part_shingles)), sketch_chunk
        )
        return _or_empty(
            F.when(F.size(words) > 0, self._least(F.flatten(chunk_sketches)))
        )

    def _least(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def to_hex(sketch: Column | str) -> Column:
    """Encode the sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(_or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _or_empty(sketch: Column | str) -> Column:
    return F.coalesce(sketch, F.array().cast("array<bigint>"))


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(sample, reference)), F.size(sample)),
        F.lit(1.0),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be recomputed per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
