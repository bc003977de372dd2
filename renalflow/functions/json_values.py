"""Parse JSON with an unknown schema, one nesting level at a time.

With a typed schema, `from_json` discards an entire map if one value has the wrong type. With a
string schema, it cannot distinguish `"0.5"` from `0.5`. To preserve types, `json_array` prefixes
every string with a marker. Each level is then parsed as strings, and a value's first character
identifies its JSON type. The other functions in this module expect these marked values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    substr,
    transform,
    try_element_at,
    when,
)

from renalflow.functions.columns import ColumnOrName
from renalflow.functions.numbers import stored_number

_STRING_MARKER = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)("?)'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into marked elements. JSON `null` returns []; other input returns null."""
    marked = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1$2')
    # The parser ignores anything after the first value, so add a sentinel to detect trailing text.
    wrapped = concat(lit("["), marked, lit(',["end"]]'))
    parsed = from_json(wrapped, "array<array<string>>", _STANDARD_JSON)

    def unwrap(pair: Column) -> Column:
        return when(get(pair, 1) == array(lit("end")), coalesce(pair[0], array()))

    return transform(array(parsed), unwrap)[0]


def json_members(value: Column) -> Column:
    """Parse a JSON object into a map that may have duplicate keys. Non-objects return null."""
    return from_json(value, "map<string,string>")


def json_member(members: Column, key: Column, ignore_case: bool = False) -> Column:
    """Return the last value for the lowercase `key` in a `json_members` map."""
    marked_key = concat(lit(_STRING_MARKER), key)
    matches = F.filter(
        map_entries(members),
        lambda m: (lower(m["key"]) if ignore_case else m["key"]) == marked_key,
    )
    return try_element_at(matches, lit(-1))["value"]


def json_object(value: Column) -> Column:
    """Parse a JSON object into a map, keeping the last value per key. Non-objects return null."""

    def deduplicate_keys(members: Column) -> Column:
        keys, size = map_keys(members), F.size(members)
        last_entries = F.filter(
            map_entries(members),
            lambda m, index: array_position(reverse(keys), m["key"]) == size - index,
        )
        has_duplicates = (size > 1) & (F.size(array_distinct(keys)) < size)
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)

    return transform(array(json_members(value)), deduplicate_keys)[0]


def json_field(members: Column, key: str) -> Column:
    """Return the value for the case-sensitive `key` in a `json_object` map."""
    return members[_STRING_MARKER + key]


def json_string(value: Column) -> Column:
    """Strip the marker from a JSON string or object key. Other types return null."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_number(value: Column, allow_quoted: bool = False) -> Column:
    """Parse a number (or numeric string, if `allow_quoted`) as a double; otherwise return null."""
    quoted_number = stored_number(json_string(value)) if allow_quoted else lit(None)
    return when(value.startswith(_STRING_MARKER), quoted_number).otherwise(
        value.try_cast("double")
    )
