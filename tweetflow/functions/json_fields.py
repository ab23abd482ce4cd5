"""Column expressions that type the leaves of a parsed raw line.

A line is parsed once with ``from_json`` against :data:`tweetflow.schema.READ_SCHEMA`,
whose leaves are all strings.  ``from_json`` hands back a JSON string decoded, and any
other JSON value (number, boolean, object, array) as its raw JSON text.  The helpers
here turn those leaves into typed values with the tweet rules:

* an integer is a bare JSON integer or a quoted string of decimal digits, and must fit
  in a signed 64-bit integer; fractions, exponents and text give NULL;
* a string field must hold a JSON string; a number or object in its place gives NULL.

Nothing here leaves the JVM: the checks are regular expressions, casts and, for the
rare value whose JSON kind is ambiguous, a second, typed look at the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+\z"

# Raw text that a non-string JSON value can produce: a whole JSON number, true, false,
# or an object or array.  A JSON string with such content is perfectly valid, so only
# the rare rows matching this ask the variant parser for the value's JSON type.
_MAYBE_NOT_STRING = r"(?s)^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|\{.*\}|\[.*\])$"


def json_integer(raw: Column) -> Column:
    """BIGINT from a raw leaf holding a JSON integer, bare or quoted; NULL otherwise.

    The text must be ``-?[0-9]+``; ``try_cast`` then rejects values beyond 64 bits.
    """
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast("bigint"))


def json_string(raw: Column, line: Column, path: str) -> Column:
    """The decoded string at ``path`` when the JSON value there is a string; else NULL.

    ``path`` is where the value stands in ``line``, such as ``user.name``.  The few values
    whose raw text could also be a number, boolean, object or array are read again as each
    of these; only a string is none of them.
    """
    other = F.lit(False)
    for kind in ("double", "boolean", "array<string>", "map<string, string>"):
        schema = kind
        for name in reversed(path.split(".")):
            schema = f"struct<`{name}`: {schema}>"
        value = F.from_json(line, schema)
        for name in path.split("."):
            value = value[name]
        other = other | value.isNotNull()
    return F.when(~raw.rlike(_MAYBE_NOT_STRING), raw).when(~other, raw)


def with_leaves(schema: T.StructType, paths: list[str]) -> T.StructType:
    """``schema`` with a string leaf at each of ``paths``, such as ``retweeted_status.text``."""
    fields = {f.name: f.dataType for f in schema}
    for path in paths:
        name, _, rest = path.partition(".")
        inner = fields.get(name)
        if rest:
            fields[name] = with_leaves(inner if isinstance(inner, T.StructType) else T.StructType(), [rest])
        else:
            fields.setdefault(name, T.StringType())
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def at_path(parsed: Column, path: str) -> Column:
    """The value at ``path`` of a parsed object; NULL where any step is missing."""
    for name in path.split("."):
        parsed = parsed[name]
    return parsed


def has_top_level_key(line: Column, key: str, parsed_value: Column) -> Column:
    """True when the JSON object in ``line`` has ``key`` at top level, whatever its value.

    ``parsed_value`` is the value read for that key; when it is non-NULL the key is
    present.  A NULL can mean a JSON null, a scalar read into a struct, or no key at all;
    only lines whose text mentions the key pay for listing the object's keys.
    """
    quoted = f'"{key}"'
    return parsed_value.isNotNull() | (
        (F.instr(line, quoted) > 0) & F.coalesce(F.array_contains(F.json_object_keys(line), key), F.lit(False))
    )


def parse_object(line: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """The fields of ``schema`` when ``line`` is exactly one JSON object; NULL otherwise.

    The parser stops after the first value of a text.  So the line is read as the content of
    an array inside an object that has a closing field after it: the field is only found,
    and the array only has one element, if nothing but white space surrounds the object.
    """
    wrapped = T.StructType([T.StructField("lines", T.ArrayType(schema)), T.StructField("closed", T.IntegerType())])
    text = F.concat(F.lit('{"lines":['), line, F.lit('],"closed":1}'))
    read = F.filter(F.array(F.from_json(text, wrapped, options)), lambda r: (r["closed"] == 1) & (F.size(r["lines"]) == 1))
    return F.get(F.get(read, F.lit(0))["lines"], F.lit(0))
