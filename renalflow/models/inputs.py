"""Model features: one row per session or patient, with implausible values treated as missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from renalflow.functions.clinical import gender_code
from renalflow.functions.numbers import null_if_out_of_range
from renalflow.functions.times import age_years
from renalflow.operators.joins import skew_join
from renalflow.plans.labs import LAB_COLUMNS
from renalflow.plans.prescriptions import DRUG_CLASSES, drug_class_flags, net_weights
from renalflow.plans.sessions import active_sessions, filter_dated_rows
from renalflow.sources.source import Source

# Wide bounds that exclude only data entry errors, such as a misplaced decimal point.
AGE_RANGE = (0, 120)
VITAL_SIGN_RANGE = (20, 300)
BODY_WEIGHT_RANGE = (20, 300)
WEIGHT_CHANGE_RANGE = (-10, 15)
LAB_VALUE_RANGE = (0, 500)

PRE_TREATMENT_FEATURES = (
    "gender",
    "age",
    "systolics",
    "diastolics",
    "pulses",
    "dry_weight",
    "excess_weight",
    "excess_share",
)


def session_inputs(spark: SparkSession, tables: Source) -> DataFrame:
    """Return one row per active session with `PRE_TREATMENT_FEATURES` and `weight_lost`."""
    excess_weight = col("weight_pre_dialysis") - col("dry_weight")
    weights = (
        filter_dated_rows(net_weights(spark, tables))
        .groupBy("hdid", "day")
        .agg(
            F.max(null_if_out_of_range("dry_weight", *BODY_WEIGHT_RANGE)).alias(
                "dry_weight"
            ),
            F.max(null_if_out_of_range(excess_weight, *WEIGHT_CHANGE_RANGE)).alias(
                "excess_weight"
            ),
            F.max(null_if_out_of_range("delta_weight", *WEIGHT_CHANGE_RANGE)).alias(
                "weight_lost"
            ),
        )
    )
    features = {
        vital: null_if_out_of_range(vital, *VITAL_SIGN_RANGE)
        for vital in ("systolics", "diastolics", "pulses")
    }
    features |= {
        "gender": gender_code("sex"),
        "age": null_if_out_of_range(age_years("birthday", "day"), *AGE_RANGE),
        "excess_share": expr("excess_weight / dry_weight"),
    }
    sessions = active_sessions(tables.read("hd_sessions"))
    return sessions.join(weights, ["hdid", "day"], "left").withColumns(features)


def plausible_labs(tables: Source) -> DataFrame:
    labs = tables.read("lab_results")
    return labs.withColumns(
        {test: null_if_out_of_range(test, *LAB_VALUE_RANGE) for test in LAB_COLUMNS}
    )


def with_drug_flags(spark: SparkSession, tables: Source, df: DataFrame) -> DataFrame:
    flagged_df = skew_join(df, drug_class_flags(spark, tables), ["patientid"], "left")
    return flagged_df.fillna(0, list(DRUG_CLASSES))
