"""Synthetic corpus rows, including the edge cases that every operator must handle."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import tiktoken

from hireloom.llm.tables import DOCUMENTS
from hireloom.llm.word_memo import SPLIT_PATTERN
from tests.builders import make_dataframe

SYLLABLES = "ba ce di fo gu ha je ki mo nu pa re si to vu wa zé ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two  Words\r\n",
    "it's they'll  I'M 'd ''s 1234567 3.14",
    "ÀÉ ß İ 東京は晴れ 🙂🙂 e\u0301 \u00a0 a\u00a0b \u2003 c\x85d \x1c\x00 \u3000x",
    "<|endoftext|> </s> [INST] \\ a\x0bb\x0cc",
    "a" * 5001 + " " * 70 + "=" * 333 + "\n" * 9,
]


def generate_text(seed, num_words):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return ``doc_id, text`` rows: all edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 60_000), generate_text(1, 40)]
    return [
        *enumerate(texts),
        (10, generate_text(1, 40)),
        (10, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, None),
    ]


def documents(spark, rows, clashing=()):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with an extra column for each name in ``clashing``."""
    docs = make_dataframe(
        spark,
        DOCUMENTS,
        (dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows),
    )
    return with_extra_columns(docs, clashing)


def with_extra_columns(df, names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tiktoken_encoding(name="byte_bpe_50k.tiktoken", pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
