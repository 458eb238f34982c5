"""JSON helpers on Spark's variant type.

The feed is JSON text. Parsing it into a variant keeps numbers exact (a
decimal stays a decimal, an integer beyond 64 bits stays exact) where
``from_json`` into strings or ``get_json_object`` would pass them through a
double. A variant itself turns numbers with an exponent or more than 38 digits
into doubles, so these few are written out before parsing, and the longest are
parsed as marked text that still counts as a number here. All helpers are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"
TEXT_MAP = "map<string,string>"
# Objects may repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Stands around a number that is kept as text: a character that Unicode reserves
# for use inside programs, so that texts don't hold it.
MARK = "\uFDD0"
_EXACT = "^[0-9.-]{1,38}$"
_PLAIN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+"
_INEXACT = rf"(?:{_PLAIN}[eE][+-]?+[0-9]++|(?=-?+[0-9.]{{39}}){_PLAIN})(?=[ \t\r\n]*+(?:[,\]}}]|\z))"
# Everything up to the next such number: strings as a whole, other numbers, the rest.
_BEFORE = rf'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!{_INEXACT})[0-9-][0-9.]*+|[^"0-9-]++)*+)'
# What comes before a number is searched for first: it is rarer than digits.
_MAYBE_INEXACT = r"[:,\[ \t\r\n](?=[-0-9])-?+[0-9.]++(?:[eE]|(?<=[0-9.]{39}))"
# Numbers with larger exponents stay as they were sent.
_MAX_EXPONENT = 10_000


def exact_numbers(text: Column) -> Column:
    """JSON text whose numbers a variant holds exactly.

    Exponents are written out, and numbers that are then too long become marked
    strings. Anything else stays as it is, also text that isn't JSON.
    """
    parts = F.split(F.regexp_replace(text, f"{_BEFORE}({_INEXACT})", f"$1{MARK}$2{MARK}"), MARK)

    def written(part: Column, place: Column) -> Column:
        digits = plain_digits(part)
        kept = F.when(digits.rlike(_EXACT), digits).otherwise(
            F.concat(F.lit(f'"{MARK}'), digits, F.lit(f'{MARK}"')))
        return F.when(place % 2 == 1, kept).otherwise(part)

    inexact = F.concat(F.lit(" "), text).rlike(_MAYBE_INEXACT)
    return F.when(inexact & ~text.contains(MARK), F.array_join(F.transform(parts, written), "")).otherwise(text)


def plain_digits(number: Column) -> Column:
    """The text of a JSON number without exponent or needless zeros."""
    whole, fraction = F.regexp_extract(number, r"^-?([0-9]+)", 1), F.regexp_extract(number, r"\.([0-9]+)", 1)
    size = F.length(F.regexp_extract(number, "[eE][+-]?0*([0-9]*)$", 1))
    exponent = F.when(size.between(1, 5), F.regexp_extract(number, "[eE](.+)$", 1).try_cast("int")).otherwise(0)
    digits, point = F.concat(whole, fraction), F.length(whole) + exponent
    before = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, "0")).otherwise("0")
    after = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(
        F.concat(F.repeat(F.lit("0"), -point), digits))
    sign = F.when(number.startswith("-") & number.rlike("^[^eE]*[1-9]"), "-").otherwise("")
    text = F.concat(sign, F.regexp_replace(before, "^0+(?=[0-9])", ""), F.lit("."), after)
    return F.when((size > 5) | (F.abs(exponent) > _MAX_EXPONENT), number).otherwise(F.regexp_replace(text, r"\.?0*$", ""))


def parse(text: Column) -> Column:
    """Standard JSON text to a variant; null for anything that does not parse."""
    return F.try_parse_json(exact_numbers(text))


def marked(text: Column) -> Column:
    """``text`` as the first of two elements of a JSON array, parsed.

    The parser stops after the first complete value and ignores the rest. With
    a checksum of the text behind it, text after the value can't go unnoticed.
    """
    return F.try_parse_json(F.concat(F.lit("["), exact_numbers(text), F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_one_value(array: Column, text: Column) -> Column:
    """Whether :func:`marked` text is JSON text of just one value."""
    return F.coalesce(F.try_variant_get(array, "$[1]", "long") == F.xxhash64(text), F.lit(False))


def kind(value: Column) -> Column:
    """The JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def marked_field(array: Column, name: str, as_type: str = "variant") -> Column:
    """A top-level member of the object in :func:`marked` text (null when absent)."""
    return F.try_variant_get(array, f"$[0].{name}", as_type)


def marked_string(array: Column, name: str, text: Column) -> Column:
    """``text``, which is such a member as text, if the member is a JSON string; else null."""
    # Other kinds all start like this, so that few strings need a look at their kind.
    unclear = F.substring(text, 1, 1).isin(*"-0123456789{[") | text.isin("true", "false")
    is_string = ~unclear | (kind(marked_field(array, name)) == "STRING")
    return F.when(is_string & ~text.startswith(MARK), text)


def is_number(value: Column) -> Column:
    k = kind(value)
    plain = (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL") | (k == "INT") | (k == "FLOAT")
    return plain | ((k == "STRING") & value.cast("string").startswith(MARK))


def number(value: Column) -> Column:
    """A JSON number as a double, null for other kinds."""
    exact = F.try_variant_get(value, "$", "double")
    return F.when(is_number(value), F.coalesce(exact, cell_text(value).try_cast("double")))


def object_map(value: Column, as_type: str = OBJECT_MAP) -> Column:
    """A variant object as ``map<string, variant>``, or as ``map<string, string>``
    whose values :func:`cell_text` completes; null for other kinds."""
    return F.try_variant_get(value, "$", as_type)


def marked_object(array: Column, name: str, as_type: str = OBJECT_MAP) -> Column:
    """A member of the object in :func:`marked` text that is an object, or a JSON string
    whose text holds one, as a map.

    Some producers send the row image as a string of JSON text; both forms
    give the same map. Anything else gives null.
    """
    value = marked_field(array, name)
    encoded = F.when(kind(value) == "STRING", object_map(parse(value.cast("string")), as_type))
    return F.coalesce(marked_field(array, name, as_type), encoded)


def cell_text(value: Column) -> Column:
    """The text stored for one JSON value.

    Strings keep their characters, integers give their digits, decimals their
    exact value without trailing fractional zeros, booleans ``true``/``false``,
    arrays and objects compact JSON with sorted keys, and JSON null gives null.
    """
    return _without_marks(value.cast("string"))


def unmarked(text: Column) -> Column:
    """:func:`cell_text` of a value that is text already; most texts have no marks and are only searched once."""
    return F.when(text.contains(MARK), _without_marks(text)).otherwise(text)


def _without_marks(text: Column) -> Column:
    for mark in (f'"{MARK}', f'{MARK}"', MARK):
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)
