"""Typed reads of fields inside the JSON payload of an event.

The payload is parsed once per row into a VARIANT with ``try_parse_json`` (null for text that is
not one complete JSON value). Fields are then read from the variant's binary form, which is much
cheaper than re-scanning the text for every field. A field of the wrong JSON type reads as null,
so a quoted number never passes for an integer. Repeated keys keep their last value, which
needs ``spark.sql.variant.allowDuplicateKeys`` (set by ``eventlens.session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON type names as reported by schema_of_variant for a scalar.
_INTEGER = "BIGINT"
_STRING = "STRING"
_BOOLEAN = "BOOLEAN"


# Spark's JSON readers stop after the first value of a text. Put in an array before this mark, a
# text is one complete value exactly when the mark comes second and last.
_END = "~end~"


def before_end_mark(text: Column) -> Column:
    """VARIANT of an array of the JSON ``text`` and the end mark; null if that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def complete_value(marked: Column) -> Column:
    """The one JSON value that was put before the end mark; null if there was more or less."""
    second = F.try_variant_get(marked, "$[1]", "string")
    return F.when(
        (second == _END) & F.try_variant_get(marked, "$[2]", "variant").isNull(),
        F.try_variant_get(marked, "$[0]", "variant"),
    )


def _typed(variant: Column, path: str, json_type: str, spark_type: str) -> Column:
    field = F.try_variant_get(variant, path, "variant")
    return F.when(
        F.schema_of_variant(field) == F.lit(json_type),
        F.try_variant_get(variant, path, spark_type),
    )


def integer_field(variant: Column, path: str) -> Column:
    """BIGINT at ``path`` if it is a JSON integer, else null."""
    return _typed(variant, path, _INTEGER, "bigint")


def string_field(variant: Column, path: str) -> Column:
    """Unescaped text at ``path`` if it is a JSON string, else null."""
    return _typed(variant, path, _STRING, "string")


def boolean_field(variant: Column, path: str) -> Column:
    """BOOLEAN at ``path`` if it is a JSON true or false, else null."""
    return _typed(variant, path, _BOOLEAN, "boolean")


PARSED = "_payload"
_MARKED = "_marked_payload"


def with_parsed_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed payload as a column, so every field read below uses one parse per row.

    The parse is a column of its own projection, which Spark computes once however often it is
    read.
    """
    marked = df.withColumn(_MARKED, before_end_mark(F.col(payload)))
    return marked.withColumn(PARSED, complete_value(F.col(_MARKED))).drop(_MARKED)


def parsed() -> Column:
    return F.col(PARSED)
