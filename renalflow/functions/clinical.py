"""Column expressions for ward-specific codes and clinical measurements."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, raise_error, when

from renalflow.functions.columns import ColumnOrName, as_column

# Inclusive status range for sessions that are in progress or completed.
ACTIVE_STATUSES = ("2", "4")
# Flag value that marks a running treatment or an active prescription.
FLAG_ON = "1"
# Maps the ward's sex codes to the gender codes expected by the scoring service.
GENDER_BY_SEX = {1: 0, 2: 1}
# Default height for patients with no recorded measurement.
DEFAULT_HEIGHT_CM = 177


def is_active(status: ColumnOrName) -> Column:
    """Check whether a status is active. Uses string comparison, so '25' is and '40' is not."""
    return as_column(status).between(*ACTIVE_STATUSES)


def is_flag_set(flag: ColumnOrName) -> Column:
    return as_column(flag) == FLAG_ON


def is_whole_number(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A *[+-]?[0-9]+ *\z")


def recode(
    code: ColumnOrName, mapping: Mapping[int, int], strict: bool = False
) -> Column:
    """Map a numeric string code, ignoring padding and leading zeros. Unmapped codes become null.

    If `strict` is set, non-integer strings raise an error.
    """
    code = as_column(code)
    result = when(
        ~is_whole_number(code) & strict, raise_error("a code is no whole number")
    )
    for raw_code, mapped_code in mapping.items():
        result = result.when(code.rlike(rf"\A *0*{raw_code} *\z"), mapped_code)
    return result


def gender_code(sex: ColumnOrName) -> Column:
    return recode(sex, GENDER_BY_SEX)


def height_metres(centimetres: ColumnOrName) -> Column:
    return coalesce(centimetres, lit(DEFAULT_HEIGHT_CM)).cast("double") / 100


def net_weight(gross: ColumnOrName, *tares: ColumnOrName) -> Column:
    """Subtract each tare from the gross weight in order, treating null tares as zero."""
    net = as_column(gross)
    for tare in tares:
        net = net - coalesce(tare, lit(0.0))
    return net
