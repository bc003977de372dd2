"""Unit conversion by machine brand."""

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper, when
from pyspark.sql.types import DoubleType, NumericType

from renalflow.functions.columns import ColumnOrName
from renalflow.functions.numbers import NUMBER_PATTERN


class Factor(NamedTuple):
    divides: bool
    amount: float


def parse_factor(text: str) -> Factor | None:
    """Parse a factor like '*1000' or '/100'. Raise for '' or '/0'; return None for other text."""
    if not isinstance(text, str) or not text:
        raise ValueError(f"a unit factor must be text like '*1000', not {text!r}")
    operator = text[0]
    amount = text[1:].strip().replace(",", "")
    if operator not in "*/" or not re.fullmatch(NUMBER_PATTERN, amount):
        return None
    if operator == "/" and np.float32(amount) == 0:
        raise ValueError(f"unit factor {text!r} divides by zero")
    return Factor(operator == "/", float(amount))


def is_brand(machine_id: ColumnOrName, brand: str) -> Column:
    """Check whether the untrimmed id starts with `brand`, ignoring case. Null ids yield null."""
    return upper(machine_id).startswith(brand.upper())


class UnitRules:
    """Conversion factors by brand and column, such as `{"ACME": {"uf_rate": "*1000"}}`.

    Factors are validated on construction and columns in `apply`, both before any data is read.
    """

    def __init__(self, rules: Mapping[str, Mapping[str, str]]):
        self._rules = [
            (brand, column, parse_factor(text))
            for brand, factors in rules.items()
            for column, text in factors.items()
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply each conversion rule to the rows whose `machineid` matches its brand."""
        types = {field.name: field.dataType for field in df.schema}
        converted = {}
        for brand, column, _ in self._rules:
            if not isinstance(types.get(column), NumericType):
                raise ValueError(
                    f"unit rule for {brand}: {column} is not a numeric column"
                )
            precision = "double" if types[column] == DoubleType() else "float"
            converted[column] = self.convert(column, col(column), precision)
        return df.withColumns(converted)

    def convert(self, column: str, value: Column, precision: str = "float") -> Column:
        """Convert `value` using the rules for `column`, in 'float' or 'double' precision."""
        value = value.cast(precision)
        for brand, factor in self._factors(column):
            amount = lit(factor.amount).cast(precision)
            scaled = value / amount if factor.divides else value * amount
            value = when(
                is_brand("machineid", brand), scaled.cast(precision)
            ).otherwise(value)
        return value

    def converts(self, column: str) -> Column:
        """Check whether a conversion for `column` applies to the row's `machineid`."""
        matched = lit(False)
        for brand, _ in self._factors(column):
            matched = matched | is_brand("machineid", brand)
        return matched

    def _factors(self, column: str) -> list[tuple[str, Factor]]:
        return [
            (brand, factor)
            for brand, name, factor in self._rules
            if name == column and factor
        ]
