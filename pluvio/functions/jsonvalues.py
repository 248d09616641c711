"""Typed access to JSON values held as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


#: Put behind a text to see whether the parser has read it to its end.
_END = "end of text"


def json_objects(text: Column) -> Column:
    """An array of the JSON object that the whole ``text`` is, as a variant; empty for any other text, or NULL.

    Explode it to parse each text once: Spark would repeat a parsing expression
    for every filter and column that uses its result.

    The parser stops after the first value and ignores what follows.  The text
    is therefore parsed as the first of two array elements: anything behind the
    object breaks the array or adds elements to it.
    """
    def is_whole(pair: Column) -> Column:
        ends = F.try_variant_get(pair, "$[1]", "string") == _END
        return F.coalesce(ends & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.lit(False))

    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    objects = F.transform(F.filter(F.array(pair), is_whole), lambda p: F.try_variant_get(p, "$[0]", "variant"))
    return F.when(F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")), objects)


def is_json_object_text(text: Column) -> Column:
    """True when the whole ``text`` is one JSON object, false for any other text, NULL for NULL."""
    return F.when(text.isNotNull(), F.coalesce(F.size(json_objects(text)) == 1, F.lit(False)))


def json_type(v: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for a JSON null, NULL for an absent key."""
    return F.schema_of_variant(v)


def json_integer(v: Column) -> Column:
    """A JSON value read as a 64-bit integer, or NULL when it is not one.

    Accepted: JSON integers, whole-valued numbers (``5.0``, ``1e3``), strings of
    an optional sign and ASCII digits (``"5"``, ``"-3"``) and booleans
    (true 1, false 0), all inside the 64-bit range.
    """
    kind = json_type(v)
    as_text = F.variant_get(v, "$", "string")
    as_double = F.try_variant_get(v, "$", "double")
    whole_decimal = F.when(
        F.regexp_like(as_text, F.lit(r"^[+-]?[0-9]+(\.0*)?\z")),
        F.regexp_extract(as_text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )
    whole_double = F.when(
        (as_double == F.floor(as_double))
        & (as_double >= F.lit(-9.223372036854775808e18))
        & (as_double < F.lit(9.223372036854775808e18)),
        as_double.try_cast("bigint"),
    )
    return (
        F.when(kind.isin(_INTEGER_TYPES), F.variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL"), whole_decimal)
        .when(kind.isin("DOUBLE", "FLOAT"), whole_double)
        .when(
            kind == "STRING",
            F.when(F.regexp_like(as_text, F.lit(r"^[+-]?[0-9]+\z")), as_text.try_cast("bigint")),
        )
        .when(kind == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    )
