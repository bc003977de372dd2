"""Machine readings: latest readings per tag, unit normalization and treatment summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from renalflow.functions.clinical import is_flag_set
from renalflow.functions.numbers import null_if_not_finite
from renalflow.operators.joins import skew_join
from renalflow.operators.latest import top_n_per_key
from renalflow.plans.prescriptions import net_weights
from renalflow.plans.sessions import get_current_sessions, filter_dated_rows
from renalflow.settings import DEFAULTS, Settings
from renalflow.sources.source import SourceLike, open_source, read_table

# Maps each machine feature name to its column in the readings table.
SIGNAL_COLUMNS = {
    "arterial_blood_flow": "bloodflow",
    "blood_temperature": "bodytemperature",
    "dialysate_conductivity": "liqconct",
    "dialysate_temperature": "liqtemp",
    "dialysisate_flow_rate": "liqflow",
    "heparin_delivery_rate": "anticglflow",
    "target_uf": "ufgoal",
    "tmp": "tmp",
    "total_uf": "ufvolumn",
    "uf_rate": "ufrate",
    "venous_pressure": "vp",
}


def filter_treatment_readings(readings: DataFrame) -> DataFrame:
    """Keep readings taken while a treatment is in progress."""
    return readings.filter(is_flag_set("startflag"))


def tagged_readings(readings: DataFrame) -> DataFrame:
    """Keep treatment readings with a non-null tag and timestamp, and add `day`."""
    return filter_dated_rows(
        filter_treatment_readings(readings).filter("nfcno IS NOT NULL")
    )


def get_tag_patient_pairs(tags: DataFrame) -> DataFrame:
    """Return the distinct non-null (tag, patient) pairs."""
    return tags.dropna().distinct()


def rename_signal_columns(readings: DataFrame) -> DataFrame:
    return readings.withColumnsRenamed(
        {column: feature for feature, column in SIGNAL_COLUMNS.items()}
    )


def newest_readings(readings: DataFrame, n: int, distinct: bool = False) -> DataFrame:
    """Return the latest `n` `tagged_readings` rows per tag and day, deduplicated if `distinct`."""
    return top_n_per_key(readings, ["nfcno", "day"], ["hddate", "id"], n, distinct)


def latest_readings_by_tag(
    spark: SparkSession, source: SourceLike, n: int = 5
) -> DataFrame:
    """Return the latest `n` treatment readings per tag and day, with their row number `rn`."""
    readings = tagged_readings(read_table(spark, source, "machine_readings"))
    value_columns = [
        "hddate",
        "machineid",
        "systolic",
        "diastolic",
        "pulse",
        "ufvolumn",
        "ufrate",
    ]
    return newest_readings(readings, n).selectExpr(
        "nfcno", "day", "rn", "id AS reading_id", *value_columns
    )


def readings_in_common_units(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each reading's signals using the unit rules for its machine's brand."""
    readings = rename_signal_columns(read_table(spark, source, "machine_readings"))
    return settings.unit_rules.apply(
        readings.selectExpr("id AS reading_id", "machineid", *SIGNAL_COLUMNS)
    )


def treatment_summary(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate treatment metrics per patient and day, including fluid removed and weight lost.

    Readings are pre-aggregated per tag and day, so a high-volume tag contributes only one row
    per day to the join with the tag table.
    """
    tables = open_source(spark, source)
    fluid_removed = settings.unit_rules.convert("total_uf", col("ufvolumn"), "double")
    per_tag = (
        tagged_readings(tables.read("machine_readings"))
        .withColumns(
            {
                "flow": null_if_not_finite("bloodflow"),
                "removed": null_if_not_finite(fluid_removed),
            }
        )
        .select("id", "nfcno", "day", "hddate", "systolic", "flow", "removed")
        .distinct()
        .groupBy("nfcno", "day")
        .agg(
            expr("count(*) AS readings"),
            expr("min(hddate) AS first_time"),
            expr("max(hddate) AS last_time"),
            expr("min(systolic) FILTER (WHERE systolic > 0) AS min_systolic"),
            expr("sum(flow) AS flow_sum"),
            expr("count(flow) AS flow_count"),
            expr("max(removed) AS total_uf"),
        )
    )
    per_patient = (
        skew_join(per_tag, get_tag_patient_pairs(tables.read("device_tags")), ["nfcno"])
        .groupBy("patientid", "day")
        .agg(
            expr("sum(readings) AS readings"),
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("min(min_systolic) AS min_systolic"),
            expr("try_divide(sum(flow_sum), sum(flow_count)) AS mean_blood_flow"),
            expr("max(total_uf) AS total_uf"),
        )
    )
    weight_lost = (
        filter_dated_rows(net_weights(spark, tables))
        .groupBy("hdid", "day")
        .agg(F.max(null_if_not_finite("delta_weight")).alias("weight_lost"))
    )
    return (
        get_current_sessions(tables.read("hd_sessions"))
        .join(per_patient, ["patientid", "day"], "left")
        .join(weight_lost, ["hdid", "day"], "left")
        .select("patientid", "day", "hdid", *per_patient.columns[2:], "weight_lost")
        .fillna({"readings": 0})
    )
