"""Storage for a tokenized corpus: compressed binary files that form one token stream in ``doc_id`` order."""

import json
import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from hireloom.llm import batches
from hireloom.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    MEBIBYTE,
    Batches,
    TextKernel,
)
from hireloom.llm.patched_blocks import PERCENTILE
from hireloom.llm.token_file import TokenFile, TokenFileWriter
from hireloom.llm.word_memo import CachedWordEncoder
from hireloom.session import session_settings, task_count
from hireloom.storage import task_files
from hireloom.storage.files import make_folder, qualify_path, read_bytes
from hireloom.storage.table import Table

# Target bytes of text per task. Larger tasks get a higher word cache hit rate.
TASK_BYTES = 160 * MEBIBYTE

# Roll over to a new file once the current one has this many tokens.
FILE_TOKENS = 1 << 26

_ENCODE_BYTES = 2 * MEBIBYTE
_READ_TOKENS = 1 << 20

_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(
        ["task", "number", "tokens", "first_doc_id", "last_doc_id"], pa.int64()
    )
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "ids_crc32": pa.int64(),
    }
)


def make_tokenizer_factory(spark: SparkSession, path: str) -> Callable[[], TextKernel]:
    """Broadcast a Hugging Face ``tokenizer.json`` and return a factory that loads it in each task.

    Texts are encoded without truncation, padding or added special tokens, and special token strings in the
    input are treated as ordinary text. A plain byte-level BPE encodes each distinct word once and caches
    the result; any other tokenizer encodes the full texts.
    """
    tokenizer_json = spark.sparkContext.broadcast(read_bytes(spark, path).decode())
    use_word_cache = _is_plain_byte_level(json.loads(tokenizer_json.value))

    def make_kernel() -> TextKernel:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            CachedWordEncoder(partial(_encode_words, tokenizer))
            if use_word_cache
            else partial(_encode_texts, tokenizer)
        )

    return make_kernel


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files, with a manifest table listing the files of the last completed write."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: Callable[[], TextKernel],
        end_id: int,
        percentile: float = PERCENTILE,
        file_tokens: int = FILE_TOKENS,
    ) -> "TokenStore":
        """Tokenize each row's ``text``, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

        Rows are sorted before tokenizing because the token ids are larger than the text. A null text is
        treated as empty and produces only ``end_id``. Rows with a null ``doc_id`` come first. Rows with the
        same ``doc_id`` are all stored, ordered by text hash. Other columns are ignored, and empty input
        produces no files. Texts are sent to Python in batches of ``BATCH_BYTES``, unless the session
        configures its own batch size.
        """
        if not 0 < percentile <= 1:
            raise ValueError("percentile must be above 0 and at most 1")
        spark = docs.sparkSession
        store = cls(spark, qualify_path(spark, folder))
        texts = docs.select(
            F.col("doc_id").cast("bigint"), batches.to_utf8("text").alias("text")
        )
        total_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
        num_partitions = max(
            math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
        )
        sort_keys = "doc_id", F.xxhash64("text")
        sorted_texts = texts.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        make_folder(spark, store.folder)
        write_partition = partial(
            _write_files, store.folder, tokenizer, end_id, percentile, file_tokens
        )
        with_partition_id = sorted_texts.withColumn("task", F.spark_partition_id())
        with session_settings(
            spark,
            {
                BATCH_BYTES_CONFIG_KEY: spark.conf.get(BATCH_BYTES_CONFIG_KEY, None)
                or str(BATCH_BYTES)
            },
        ):
            store._listing().replace(
                with_partition_id.mapInArrow(
                    write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
                )
            )
        return store

    def files(self) -> DataFrame:
        """Return each file's ``path``, ``tokens``, first and last doc_id, and ``start`` offset in the token stream."""
        end_offset = F.sum("tokens").over(Window.orderBy("task", "number"))
        return (
            self._listing()
            .read()
            .withColumn("start", end_offset - F.col("tokens"))
            .drop("task", "number")
        )

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Return ``doc_id, start, ids, ids_crc32`` for all documents or a range of ``doc_ids``.

        Only the blocks containing those documents are read. The checksum is computed over the decoded
        token ids as little-endian unsigned 32-bit integers.
        """
        files = self.files()
        if doc_ids is not None:
            files = files.where(
                (F.col("last_doc_id") >= doc_ids.start)
                & (F.col("first_doc_id") < doc_ids.stop)
            )
        partitioned_files = files.select("path", "start").repartitionByRange(
            task_count(self.spark), "start"
        )
        return partitioned_files.mapInArrow(
            partial(_read_files, doc_ids), from_arrow_schema(_DOCUMENT_SCHEMA)
        )

    def _listing(self) -> Table:
        return Table(self.spark, f"{self.folder}/files")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    token_ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        for text in _decode_texts(texts)
    ]
    return pa.array(token_ids, pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in batches, using the encoding's ``word_ids`` to map each token back to its word."""
    token_ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for word_batch in batched(_decode_texts(words), 512):
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoding.ids, np.int32))
        lengths.append(np.bincount(encoding.word_ids, minlength=len(word_batch)))
    return batches.unflatten_lists(
        np.concatenate(token_ids), batches.sizes_to_offsets(np.concatenate(lengths))
    )


def _encode_slices(
    encode: TextKernel, end_id: int, rows: Batches
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in rows:
        for row_slice in batches.iter_row_slices(
            batches.flatten_texts(batch["text"])[1], _ENCODE_BYTES
        ):
            token_ids, offsets = batches.flatten_lists(encode(batch["text"][row_slice]))
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            yield batch[row_slice], batches.unflatten_lists(
                terminated_ids, offsets + np.arange(len(offsets))
            )
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def _write_files(
    folder: str,
    tokenizer: Callable[[], TextKernel],
    end_id: int,
    percentile: float,
    file_tokens: int,
    rows: Batches,
) -> Batches:
    """Write a partition's token files and yield a manifest entry for each.

    File names are unique, so a retried task can't overwrite another attempt's output.
    """
    slices = _encode_slices(tokenizer(), end_id, rows)
    for file_number, first_slice in enumerate(slices):
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        partition_id = first_slice[0]["task"][0].as_py()
        with task_files.create(path) as file:
            writer = TokenFileWriter(file, percentile)
            for docs, token_ids in chain([first_slice], slices):
                writer.add(docs["doc_id"], token_ids)
                if writer.tokens >= file_tokens:
                    break
            writer.finish()
        entry = (
            path,
            partition_id,
            file_number,
            writer.tokens,
            *pc.min_max(writer.doc_ids).as_py().values(),
        )
        yield pa.record_batch([[value] for value in entry], schema=_MANIFEST_SCHEMA)


def _read_files(doc_ids: range | None, listing: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in listing):
        with task_files.open_random_access(entry["path"]) as file:
            reader = TokenFile(file)
            start, end = 0, len(reader.doc_ids)
            if doc_ids is not None:
                non_null_ids = reader.doc_ids.drop_null().to_numpy()
                start, end = (
                    np.searchsorted(non_null_ids, [doc_ids.start, doc_ids.stop])
                    + reader.doc_ids.null_count
                )
            for row_slice in batches.iter_row_slices(
                reader.starts[start : end + 1], _READ_TOKENS
            ):
                rows = slice(start + row_slice.start, start + row_slice.stop)
                offsets, token_ids = reader.starts[rows] + entry[
                    "start"
                ], reader.documents(rows)
                yield pa.record_batch(
                    [
                        reader.doc_ids[rows],
                        offsets,
                        token_ids,
                        _compute_checksums(token_ids),
                    ],
                    schema=_DOCUMENT_SCHEMA,
                )


def _compute_checksums(token_ids: pa.ListArray) -> list[int]:
    values, offsets = batches.flatten_lists(token_ids)
    return [
        zlib.crc32(values[start:end].astype("<i4", copy=False))
        for start, end in pairwise(offsets)
    ]
