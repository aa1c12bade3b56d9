"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"


def with_parsed_json(
    df: DataFrame, json_col: Column | str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is exactly one complete JSON object.

    ``from_json`` alone ignores trailing content and returns partial results for truncated input.
    Parsing ``[<json>,<sentinel>]`` instead validates completeness in the same pass.
    """
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    parsed = F.from_json(
        wrapped_json,
        ArrayType(StructType([*schema, StructField(_END_SENTINEL, BooleanType())])),
        _STRICT_JSON_OPTIONS,
    )
    # explode acts as an optimizer barrier so the JSON is parsed once; otherwise each filter would parse it again.
    df = df.withColumn(output_col, F.explode(F.array(parsed)))
    is_complete = (F.size(output_col) == 2) & F.get(output_col, 1)[_END_SENTINEL]
    return df.withColumn(
        output_col, F.when(is_complete, F.get(output_col, 0).dropFields(_END_SENTINEL))
    )
