"""JSON payload access through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` (null when it is not JSON);
fields are then read by path with their JSON type available, so a number and
a string of digits can be told apart without re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# Follows a payload inside an array; see ``parse``.
_END = "end of the payload"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse(text: Column | str) -> Column:
    """The payload's JSON value; null when it is not JSON or when text follows the value.

    The parser stops after the first complete value, so the payload is parsed
    as the first of two elements: anything behind it displaces the second.

    An object may repeat a key; the last value counts.  Spark reads such objects only if the
    session allows it, so this sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    SparkSession.active().conf.set(_REPEATED_KEYS, "true")
    value = F.col(text) if isinstance(text, str) else text
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f', "{_END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == _END
    # Taken by its place, not by a condition, so that the text is parsed once for both uses.
    return F.try_element_at(F.array(F.try_variant_get(both, "$[0]", "variant")), F.when(whole, F.lit(1)))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (false for null and other JSON)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'VOID' (JSON null), ..., null if absent."""
    return F.schema_of_variant(field(v, key))


def text(v: Column, key: str) -> Column:
    """A field as text: strings unescaped, other JSON values as their JSON text."""
    return F.try_variant_get(v, f"$.{key}", "string")


def is_integer_type(type_name: Column) -> Column:
    return type_name.isin(INTEGER_TYPES)


def evaluate_once(df, expr: Column, name: str):
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters over derived columns are pushed below projections with the
    defining expression copied in, so an expensive parse referenced by several
    predicates would run several times per row.  A generator output cannot be
    substituted that way: exploding a one-element array computes the value
    once and later filters read the column.  The value is computed in a projection
    before, since only projections share the steps that an expression repeats.
    """
    value = f"{name}_value"
    return df.withColumn(value, expr).select("*", F.explode(F.array(value)).alias(name)).drop(value)
