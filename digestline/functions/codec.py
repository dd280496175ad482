"""Event body encoding and decoding.

Bodies are compact UTF-8 JSON objects. Encoding keeps NULL fields (Spark
drops them by default). Decoding accepts a leading byte-order mark, keeps
non-string scalars as their JSON text and ignores extra fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def encode_body(*fields: str | Column) -> Column:
    """JSON text of the named fields, in the given order, nulls written."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BOM, "")


def body_text(value: Column) -> Column:
    """The body as text when it is valid UTF-8, else NULL."""
    return F.when(F.is_valid_utf8(value), strip_bom(value.cast("string")))


CORRUPT = "_corrupt"
STRICT = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(value: Column, schema: T.StructType) -> Column:
    """One strict JSON parse of the body; read it with ``parsed_ok`` and ``parsed_fields``.

    The body is parsed as the only element of a list that a closing field
    follows, so text after the object, or a second object, is an error. A body
    with a bracket that closes the list itself would add a field of its own, so
    where there is a bracket the fields are counted.
    """
    around = T.StructType(
        [
            T.StructField("body", T.ArrayType(schema)),
            T.StructField("end", T.IntegerType()),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )
    text = body_text(value)
    wrapped = F.concat(F.lit('{"body":['), text, F.lit('],"end":1}'))
    sound = F.when(text.contains("]"), F.size(F.json_object_keys(wrapped)) == 2).otherwise(True)
    return F.from_json(F.when(sound, wrapped), around, STRICT)


def parsed_ok(parsed: Column) -> Column:
    """True when a parsed body is one JSON object."""
    one = (F.size(parsed["body"]) == 1) & F.get(parsed["body"], F.lit(0)).isNotNull() & (parsed["end"] == 1)
    return F.coalesce(parsed[CORRUPT].isNull() & one, F.lit(False))


def parsed_fields(parsed: Column) -> Column:
    """The fields of a parsed body as a struct."""
    return F.get(parsed["body"], F.lit(0))


def is_decodable(value: Column) -> Column:
    """True when the body is non-NULL UTF-8 holding one JSON object."""
    return parsed_ok(parse_body(value, T.StructType([T.StructField("entryTime", T.StringType())])))


def decode_body(value: Column, schema: T.StructType) -> Column:
    """Struct of the schema's string fields, NULL when not decodable."""
    parsed = parse_body(value, schema)
    fields = parsed_fields(parsed)
    return F.when(parsed_ok(parsed), F.struct(*[fields[f.name].alias(f.name) for f in schema.fields]))
