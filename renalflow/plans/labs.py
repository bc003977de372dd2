"""Latest non-null result of each lab test, overall or as of a given day."""

from pyspark.sql import DataFrame, SparkSession

from renalflow.operators.joins import skew_join
from renalflow.operators.latest import last_non_null, last_non_null_by_day
from renalflow.plans.sessions import filter_dated_rows
from renalflow.sources.source import SourceLike, open_source, read_table

# Maps each feature name to its column in the lab table.
LAB_TESTS = {
    "creat": "nexam40",
    "na_concentration": "nexam44",
    "k_concentration": "nexam46",
    "cl_concentration": "nexam48",
    "hgb": "nexam18",
    "hba1c": "nexam66",
    "ca": "nexam50",
}
LAB_COLUMNS = list(LAB_TESTS.values())


def latest_lab_results(labs: DataFrame) -> DataFrame:
    """Return each test's latest `day` and `value` per patient. Undated results rank as latest."""
    results = labs.filter("patientid IS NOT NULL").withColumnRenamed("examdate", "day")
    return last_non_null(results, ["patientid"], LAB_COLUMNS)


def lab_results_as_of(labs: DataFrame, patient_days: DataFrame) -> DataFrame:
    """Return each test's latest `day` and `value` as of each requested `patientid` and `day`."""
    results = labs.withColumnRenamed("examdate", "day")
    return last_non_null_by_day(results, patient_days, "patientid", LAB_COLUMNS)


def as_features(results: DataFrame) -> DataFrame:
    """Replace each test's struct column with its value, aliased to the feature name."""
    value_exprs = [
        f"{column}.value AS {feature}" for feature, column in LAB_TESTS.items()
    ]
    return results.selectExpr("*", *value_exprs).drop(*LAB_COLUMNS)


def unpivot_lab_results(results: DataFrame, *id_exprs: str) -> DataFrame:
    """Unpivot to one (`lab`, `lab_value`, `examdate`) row per test, including unmeasured tests."""
    stack_args = ", ".join(
        f"'{column}', {column}.value, {column}.day" for column in LAB_COLUMNS
    )
    stack_expr = (
        f"stack({len(LAB_COLUMNS)}, {stack_args}) AS (lab, lab_value, examdate)"
    )
    return results.selectExpr(*id_exprs, stack_expr)


def last_known_labs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each patient's latest non-null value for every test across the full history."""
    return as_features(latest_lab_results(read_table(spark, source, "lab_results")))


def labs_as_of_session(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each test's latest value and its age in days as of each session's day."""
    tables = open_source(spark, source)
    sessions = filter_dated_rows(tables.read("hd_sessions")).filter(
        "patientid IS NOT NULL"
    )
    as_of_labs = lab_results_as_of(tables.read("lab_results"), sessions)
    results = unpivot_lab_results(
        skew_join(sessions, as_of_labs, ["patientid", "day"]), "id AS hdid", "day"
    )
    return results.selectExpr("*", "date_diff(day, examdate) AS age_days").drop("day")
