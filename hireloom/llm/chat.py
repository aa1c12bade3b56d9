"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

Input rows are ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by number, nulls
last, with ties broken by role and text. Duplicate rows count as separate turns. A null role or text is
treated as empty, and rows with a null ``conv_id`` form one conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.batches import Batches, text_or_empty
from hireloom.operators.lookup import Lookup
from hireloom.operators.numbering import with_position
from hireloom.storage.scratch import materialize

TURNS_PER_PART = 512

_UNNUMBERED_PART = 2**63 - 1

_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_OR_PIECES = pa.schema(
    [
        *_DIGESTS,
        ("example", pa.int64()),
        ("part", pa.int64()),
        ("turns", pa.binary()),
        ("loss", pa.string()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Content is escaped so it cannot be mistaken for these markers or the control strings in ``reserved``: a
    backslash is inserted after the first character of each, as in ``<\/s>``, and backslashes are doubled.
    """

    turn_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )
        for first, second in product(self.control_strings, repeat=2):
            if any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            ):
                raise ValueError(
                    f"{first!r} ends as {second!r} starts, so a text next to one could form the other"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column | str) -> Column:
        control_pattern = "|".join(
            rf"\Q{control}\E" for control in self.control_strings
        )
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of unescaped ``role, text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )


TEMPLATE = ChatTemplate()


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = TEMPLATE,
    reply_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one training example per reply, with all preceding turns as context.

    Returns ``conv_id, example, examples, part, parts, text, loss_start, loss_end``. ``example`` is a zero-based
    index and ``examples`` is the conversation's example count. Only the reply is trainable: the zero-based code
    point range ``[loss_start, loss_end)`` of ``text``. With ``keep_unanswered``, a conversation that doesn't
    end in a reply gets a final example with all its turns and an empty loss span.

    Conversations are split into ``parts`` of at most ``turns_per_part`` turns, regardless of turn numbering. An
    example has one row per part it spans, ordered by ``part``, so a very long conversation is never
    collected into a single row or task.
    """
    rows = _assign_part_keys(turns, turns_per_part).withColumn(
        "is_reply", F.col("role") == reply_role
    )
    parts = _format_parts(rows, template, train_on_turn_end).join(
        _compute_example_ranges(rows, keep_unanswered), "key"
    )
    return (
        parts.where("first_example < examples")
        .withColumn(
            "example", F.explode(F.sequence("first_example", F.col("examples") - 1))
        )
        .withColumn(
            "reply",
            F.get(
                "replies", (F.col("example") - F.col("first_example")).try_cast("int")
            ),
        )
        .selectExpr(
            "key.conv_id",
            "example",
            "examples",
            "part",
            "parts",
            "if(reply IS NULL, text, left(text, int(reply.end))) AS text",
            "coalesce(reply.loss_start, 0) AS loss_start",
            "coalesce(reply.loss_end, 0) AS loss_end",
        )
    )


def trainable_text(template: ChatTemplate = TEMPLATE) -> Column:
    """Return the unescaped text in the loss span of a ``build_prefix_examples`` row."""
    return template.unescape(
        F.expr("substr(text, int(loss_start + 1), int(loss_end - loss_start))")
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = TEMPLATE
) -> DataFrame:
    r"""Compute digests to verify that formatting is lossless and that each reply is trained on exactly once.

    Returns, per conversation: the last example's turn count and the SHA-256 over ``role \n text \n`` for its
    turns, the length and SHA-256 of all trainable text, and the total length of its examples.

    A single-part conversation contained in one batch is hashed locally; for the rest, only the text to be
    hashed is shuffled. Hashing is sequential, so that text is streamed in order rather than held in memory.
    """
    turns = template.parse(
        F.when(F.col("example") == F.col("examples") - 1, F.col("text")).otherwise("")
    )
    fragments = examples.withColumns(
        {"turns": turns, "loss": trainable_text(template)}
    ).selectExpr(
        "bigint(conv_id) AS conv_id",
        "example",
        "examples",
        "part",
        "parts",
        "size(turns) AS n_turns",
        r"binary(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')) AS turns",
        "loss",
        "length(text) AS formatted_chars",
    )
    reduced = materialize(
        fragments.mapInArrow(_reduce_batches, from_arrow_schema(_DIGESTS_OR_PIECES))
    )
    is_digest = F.isnotnull("turns_sha256")
    shuffled = (
        reduced.where(~is_digest)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "example", "part")
    )
    remaining_digests = shuffled.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGESTS)
    )
    return reduced.where(is_digest).select(_DIGESTS.names).union(remaining_digests)


def _assign_part_keys(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``key, turn, role, text``, where ``key`` identifies a conversation and a range of turn numbers.

    If duplicate or null turn numbers make a part too large, the conversation is renumbered using a range sort.
    """
    part = F.coalesce(F.expr(f"turn DIV {turns_per_part}"), F.lit(_UNNUMBERED_PART))
    # A struct join key matches even when its fields are null.
    key = F.struct("conv_id", part.alias("part")).alias("key")
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    oversized_parts = rows.groupBy(key).count().where(F.col("count") > turns_per_part)
    skewed_ids = materialize(oversized_parts.select("key.conv_id").distinct())
    if not skewed_ids.isEmpty():
        skewed_lookup = Lookup(skewed_ids, ["conv_id"], nulls_match=True)
        # Materialize a unique tiebreaker so that the sort can split duplicate rows consistently across retries.
        skewed = materialize(
            skewed_lookup.join(rows, "left_semi").withColumn(
                "copy", F.monotonically_increasing_id()
            )
        )
        renumbered = with_position(skewed, skewed.columns, "turn", start=0).drop("copy")
        rows = skewed_lookup.join(rows, "left_anti").unionByName(renumbered)
    return rows.select(key, "turn", "role", "text")


def _format_parts(
    rows: DataFrame, template: ChatTemplate, train_on_turn_end: bool
) -> DataFrame:
    """Return the formatted ``text`` of each key's turns and the offsets of its ``replies``."""
    head = F.concat(
        F.lit(template.turn_start), template.escape("role"), F.lit(template.role_end)
    )
    body = F.concat(template.escape("text"), F.lit(template.turn_end))
    window = (
        Window.partitionBy("key")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reply = F.struct(
        "end",
        (F.col("end") - F.length("body")).alias("loss_start"),
        (F.col("end") - (0 if train_on_turn_end else len(template.turn_end))).alias(
            "loss_end"
        ),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", F.concat("head", "body").alias("turn")))
    )
    return (
        rows.repartition("key")
        .withColumns({"head": head, "body": body})
        .withColumn("end", F.sum(F.length("head") + F.length("body")).over(window))
        .groupBy("key")
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("is_reply"), reply))).alias(
                "replies"
            ),
        )
    )


def _compute_example_ranges(rows: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return each key's part index, part count and range of examples that include it, without reading any text."""
    part_window = Window.partitionBy("key.conv_id").orderBy("key.part")
    conversation_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unanswered_count = (
        F.lit(keep_unanswered) & ~F.last("answered").over(conversation_window)
    ).cast("int")
    return (
        rows.groupBy("key")
        .agg(
            F.count_if("is_reply").alias("n"),
            F.max_by("is_reply", F.struct("turn", "role")).alias("answered"),
        )
        .select(
            "key",
            (F.row_number().over(part_window) - 1).alias("part"),
            F.count("*").over(conversation_window).alias("parts"),
            (F.sum("n").over(part_window) - F.col("n")).alias("first_example"),
            (F.sum("n").over(conversation_window) + unanswered_count).alias("examples"),
        )
    )


def _reduce_batches(batches: Batches) -> Batches:
    for batch in batches:
        sorted_rows = batch.sort_by(
            [("conv_id", "ascending"), ("example", "ascending")]
        ).to_pylist()
        conversations = groupby(sorted_rows, itemgetter("conv_id"))
        reduced = [
            row
            for _, fragments in conversations
            for row in _reduce_pieces(list(fragments))
        ]
        yield pa.RecordBatch.from_pylist(reduced, _DIGESTS_OR_PIECES)


def _reduce_pieces(fragments: list[dict]) -> Iterator[dict]:
    """Yield the digest of a complete single-part conversation; otherwise reduce context-only rows to their length."""
    first, *rest = fragments
    if first["parts"] == 1 and first["examples"] == len(fragments):
        yield _digest(first["conv_id"], fragments)
    else:
        yield first | {
            "formatted_chars": sum(
                fragment["formatted_chars"] for fragment in fragments
            )
        }
        yield from (
            fragment | {"formatted_chars": 0}
            for fragment in rest
            if fragment["turns"] or fragment["loss"]
        )


def _digest_conversations(batches: Batches) -> Batches:
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    for rows in batched(
        (_digest(*conversation) for conversation in conversations), 4096
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGESTS)


def _digest(conv_id: int | None, fragments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for fragment in fragments:
        turns_hash.update(fragment["turns"])
        loss_hash.update(fragment["loss"].encode())
        n_turns += fragment["n_turns"]
        loss_chars += len(fragment["loss"])
        formatted_chars += fragment["formatted_chars"]
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS.names, values, strict=True))
