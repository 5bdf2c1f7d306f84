"""Typed reads of JSON leaves.

``from_json`` with a string leaf keeps a number's own text ("1999.0"),
unescapes a string and gives NULL for an absent key or a JSON null.  Integer
leaves are read as VARIANT, which tells the number 12.0 from the text "12.0".
Each helper returns the typed value, or NULL when the leaf does not read as
that type; the caller records the failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


_END = "_end_of_text"


def only_value(text: Column, schema: T.StructType | T.VariantType) -> Column:
    """The one JSON value that a text consists of (an object for a struct schema), or NULL.

    Spark's parser stops after the first whole value, whatever follows it.  So the text is read as the
    first element of an array whose second is the text's own hash: only if the text ends where its value
    does are there two elements, of which the last is that hash.
    """
    end = F.xxhash64(text).cast("string")
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
        end = F.concat(F.lit(f'{{"{_END}":'), end, F.lit("}"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    last = F.get(parsed, F.lit(1))
    last = last[_END] if isinstance(schema, T.StructType) else F.try_variant_get(last, "$", "string")
    return F.when((F.size(parsed) == 2) & (last == F.xxhash64(text).cast("string")), F.get(parsed, F.lit(0)))


_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def variant_integer(v: Column, dtype: T.DataType) -> Column:
    """An integral number (12, 12.0) or a text of digits ('12'); anything else is NULL."""
    kind, text = F.schema_of_variant(v), F.try_variant_get(v, "$", "string")
    exact = F.try_variant_get(v, "$", "decimal(38,10)")
    return (F.when(kind == "STRING", F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(dtype.simpleString())))
            .when((kind != "BOOLEAN") & (exact == F.floor(exact)), exact.try_cast(dtype.simpleString())))


def text_decimal(t: Column, dtype: T.DecimalType) -> Column:
    """A number or numeric text rounded half up to ``dtype``; anything else is NULL."""
    s = F.trim(t)
    return F.when(s.rlike(_NUMERIC_TEXT), s.try_cast(dtype.simpleString()))


def text_boolean(t: Column) -> Column:
    """true or false."""
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def text_timestamp_ntz(t: Column) -> Column:
    """ISO-8601 date-time text without a zone; the fraction is optional."""
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")
    return F.when(ok, t.try_cast("timestamp_ntz"))


def from_leaf(t: Column, dtype: T.DataType) -> Column:
    """Read a leaf as the target type: a VARIANT for integers, else a text."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return variant_integer(t, dtype)
    if isinstance(dtype, T.DecimalType):
        return text_decimal(t, dtype)
    if isinstance(dtype, T.BooleanType):
        return text_boolean(t)
    if isinstance(dtype, T.TimestampNTZType):
        return text_timestamp_ntz(t)
    return t
