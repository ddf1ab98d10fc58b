"""Reading JSON arrays of objects stored as text.

Spreadsheet exports cut cells at 32,767 characters, which leaves invalid JSON.
Whole and cut arrays go through the same parser: of a cut one, the longest part
that ends with a complete object is closed and parsed. Fields are read by key,
case-sensitive. Line breaks and tabs inside strings, which strict JSON forbids,
are read as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LENIENT = {"allowUnquotedControlChars": "true"}


def is_json_array(c: Column) -> Column:
    """True when the whole text is a valid JSON array, null when the text is null."""
    # The parser stops after the first value. Text after it breaks one of the two enclosing values.
    alone = [F.try_parse_json(F.concat(F.lit(a), c, F.lit(b))).isNotNull() for a, b in (('{"a":', "}"), ("[", "]"))]
    return F.when(c.isNotNull(), c.rlike(r"^\s*\[") & alone[0] & alone[1])


def _complete_part(c: Column) -> Column:
    """A cut array up to its last complete element that is an object, closed; null if there is none."""
    pieces = F.split(c, r"\}", -1)
    closed = lambda k: F.concat(F.array_join(F.slice(pieces, F.lit(1), k), "}"), F.lit("}]"))
    ends = F.when(F.size(pieces) > 1, F.sequence(F.size(pieces) - 1, F.lit(1), F.lit(-1)))
    # Tried from the end; once a part can be read, the others aren't looked at.
    return F.aggregate(ends, F.lit(None).cast("string"), lambda found, k: F.when(found.isNotNull(), found).when(
        F.from_json(closed(k), "array<string>", _LENIENT).isNotNull(), closed(k)))


def _objects(c: Column, schema: T.ArrayType) -> Column:
    """The objects among the elements of an array that also holds something else."""
    elements = F.filter(F.from_json(c, "array<string>", _LENIENT), lambda e: e.startswith("{") & F.try_parse_json(e).isNotNull())
    return F.transform(elements, lambda e: F.from_json(e, schema.elementType, _LENIENT))


def parse_array(c: Column, schema: T.ArrayType) -> Column:
    """Array of structs from the text, one for each complete object; other elements are skipped."""
    array = F.when(c.rlike(r"^\s*\["), c)
    part = _complete_part(array)
    parsed = F.coalesce(F.from_json(array, schema, _LENIENT), F.from_json(part, schema, _LENIENT), _objects(array, schema),
                        _objects(part, schema), F.array().cast(schema))
    return F.when(c.isNotNull(), F.filter(parsed, lambda o: o.isNotNull()))


def complete_object_count(c: Column) -> Column:
    """Number of complete top-level objects before the text breaks."""
    return F.size(parse_array(c, T.ArrayType(T.StructType([T.StructField("_", T.StringType())]))))
