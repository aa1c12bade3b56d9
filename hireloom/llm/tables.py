"""Corpus table definitions. Each table is stored in the data folder as ``<name>.parquet``."""

from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType

from hireloom.sources.datasets import Dataset
from hireloom.sources.schemas import TEXT, nullable_struct

DOCUMENTS = Dataset(
    "documents",
    nullable_struct(
        doc_id=LongType(), text=TEXT, lang=TEXT, source=TEXT, n_chars=LongType()
    ),
)
LABELS = Dataset(
    "labels",
    nullable_struct(doc_id=LongType(), quality=IntegerType(), toxic=IntegerType()),
)
EMBEDDINGS = Dataset(
    "embeddings", nullable_struct(vec_id=LongType(), embedding=ArrayType(FloatType()))
)
PAGES = Dataset("pages", nullable_struct(page_id=LongType(), url=TEXT, html=TEXT))
CONVERSATIONS = Dataset(
    "conversations",
    nullable_struct(conv_id=LongType(), turn=LongType(), role=TEXT, text=TEXT),
)
