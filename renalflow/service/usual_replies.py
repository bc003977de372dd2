"""Fast path for replies that exactly match the service's standard format.

A standard reply has one subject per element, the four maps in order with matching indexes, and
unquoted numbers of bounded size. It is valid in every dialect and needs only one typed parse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    flatten,
    from_json,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{1,30}+)?+(?:[eE]-[0-9]{1,3}+)?+"
_SCORE_MAPS = ("predict", "probability", "threshold")
_SCHEMA = (
    "array<map<string, struct<prediction struct<"
    "model map<string, string>, predict map<string, double>, "
    "probability map<string, double>, threshold map<string, double>>>>>"
)


def parse_standard_reply(body: Column) -> Column:
    """Parse the predictions from a standard-format reply. Return null for any other input."""

    def parse_element(element: Column, element_no: Column) -> Column:
        maps = map_values(element)[0]["prediction"]
        indexes = map_keys(maps["model"])
        has_valid_indexes = array_distinct(indexes) == indexes
        for name in _SCORE_MAPS:
            has_valid_indexes = has_valid_indexes & (map_keys(maps[name]) == indexes)

        def build_prediction(index: Column, position: Column) -> Column:
            return struct(
                element_no.alias("element_no"),
                map_keys(element)[0].alias("subject"),
                index.alias("model_index"),
                map_values(maps["model"])[position].alias("category"),
                map_values(maps["predict"])[position].alias("result"),
                map_values(maps["probability"])[position].alias("probability"),
                map_values(maps["threshold"])[position].alias("threshold"),
                lit(None).cast("string").alias("problem"),
            )

        return when(has_valid_indexes, transform(indexes, build_prediction))

    elements = when(
        body.rlike(_build_standard_reply_pattern()), from_json(body, _SCHEMA)
    )
    # Any element with duplicate or mismatched indexes makes the whole result null.
    return flatten(transform(elements, parse_element))


def _build_standard_reply_pattern() -> str:
    """Build the standard reply regex. Spaces in the templates match optional JSON whitespace."""

    def list_pattern(item: str) -> str:
        return f" {item} (?:, {item} )*+"

    def map_pattern(name: str, value: str) -> str:
        return (
            rf'"{name}" : \{{{list_pattern(f"{_STRING_PATTERN} : (?:{value}|null)")}\}}'
        )

    maps = " , ".join(
        [
            map_pattern("model", _STRING_PATTERN),
            *(map_pattern(n, _NUMBER_PATTERN) for n in _SCORE_MAPS),
        ]
    )
    element = rf'\{{ {_STRING_PATTERN} : \{{ "prediction" : \{{ {maps} \}} \}} \}}'
    return rf"\A \[{list_pattern(element)}\] \z".replace(" ", r"[ \t\r\n]*+")
