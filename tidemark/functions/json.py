"""JSON payload parsing with JSON kinds kept.

Bodies are parsed into Spark's ``VARIANT`` type, which keeps each value's JSON
kind (``from_json`` would coerce ``5`` into ``"5"``). A repeated key keeps its
last value when ``spark.sql.variant.allowDuplicateKeys`` is on, which
:func:`tidemark.session.configure` sets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters JSON allows between tokens.
JSON_SPACE = " \t\n\r"

# A complete JSON number.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

KINDS = ("object", "array", "string", "number", "boolean", "null")


def body_text(body: Column) -> Column:
    """Body text with a null or empty body read as ``{}``, outer spaces removed."""
    return F.btrim(F.coalesce(F.nullif(body, F.lit("")), F.lit("{}")), F.lit(JSON_SPACE))


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; null when the text does not parse.

    Spark's parser stops after the first complete value, so the text is parsed
    as the first element of an array, with its own checksum as the second. The
    checksum is found in its place only if the text holds one value and no more.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def text_kind(text: Column, parsed: Column) -> Column:
    """JSON kind of a whole text, given what :func:`parse` made of it, or ``malformed``."""
    first = F.substring(text, 1, 1)
    complete = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)
    return (
        F.when(~F.coalesce(complete, F.lit(False)), "malformed")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "null", "null")
        .when(text.rlike(_NUMBER), "number")
        .otherwise("malformed")
    )


def field(parsed: Column, name: str) -> Column:
    """Variant value of a top-level key of a parsed text; SQL null when the key is absent."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def with_object_fields(df: DataFrame, text: str, names: Iterable[str]) -> DataFrame:
    """Add the top-level fields of a column of JSON text as variants ``_<name>``.

    They are null where the text isn't a JSON object or lacks the field. Each
    text is parsed once.
    """
    parsed = df.withColumn("_text", body_text(F.col(text))).withColumn("_v", parse(F.col("_text")))
    is_object = text_kind(F.col("_text"), F.col("_v")) == "object"
    return parsed.withColumns({f"_{name}": F.when(is_object, field(F.col("_v"), name)) for name in names}).drop("_text", "_v")


def value_json(value: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(value)


def value_kind(value: Column) -> Column:
    """JSON kind of a variant value, ``absent`` when null.

    Read from the variant's type, which is cheaper than rendering it.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), "absent")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_falsy(value: Column, kind: Column) -> Column:
    """JavaScript falsiness of a JSON value: absent, null, false, 0 or ""."""
    return (
        (kind == "absent")
        | (kind == "null")
        | ((kind == "boolean") & (F.try_variant_get(value, "$", "boolean") == F.lit(False)))
        | ((kind == "number") & (F.try_variant_get(value, "$", "double") == F.lit(0.0)))
        | ((kind == "string") & (as_string(value) == F.lit("")))
    )
