"""Audits for device tags and charts that map to no patient or to multiple patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from renalflow.operators.components import connected_components
from renalflow.operators.joins import skew_join
from renalflow.sources.source import SourceLike, open_source


def device_tag_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return usage statistics and a verdict for each tag that is registered or has readings.

    The verdict is the first match among 'unassigned', 'shared', 'listed_twice', 'idle' and 'ok'.
    """
    tables = open_source(spark, source)
    registered_tags = (
        tables.read("device_tags")
        .filter("nfcno IS NOT NULL")
        .groupBy("nfcno")
        .agg(
            expr("count(patientid) AS listings"),
            expr("count(DISTINCT patientid) AS patients"),
        )
    )
    tag_usage = (
        tables.read("machine_readings")
        .filter("nfcno IS NOT NULL")
        .select("id", "nfcno", "machineid", "hddate")
        .distinct()
        .groupBy("nfcno")
        .agg(
            expr("count(*) AS readings"),
            expr("count(DISTINCT nullif(machineid, '')) AS machines"),
            expr("max(hddate) AS last_seen"),
        )
    )
    verdict = """CASE WHEN patients = 0 THEN 'unassigned'
                      WHEN patients > 1 THEN 'shared'
                      WHEN listings > 1 THEN 'listed_twice'
                      WHEN readings = 0 THEN 'idle'
                      ELSE 'ok' END AS verdict"""
    return (
        registered_tags.join(tag_usage, "nfcno", "full")
        .fillna(0)
        .selectExpr("*", verdict)
    )


def patient_identity_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group patient ids into connected components linked by shared charts and tags.

    Data can be misattributed between patients in the same group. The group id is the group's
    lowest patient id. Null and empty charts and tags do not create links.
    """
    tables = open_source(spark, source)

    def read_edges(table: str, column: str) -> DataFrame:
        link = f"concat('{column}:', nullif({column}, '')) AS link"
        return tables.read(table).selectExpr("patientid AS member", link)

    groups = connected_components(
        read_edges("hd_sessions", "chartid").union(read_edges("device_tags", "nfcno"))
    )
    group_sizes = groups.groupBy("group_id").count()
    return skew_join(groups, group_sizes, ["group_id"]).selectExpr(
        "member AS patientid", "group_id", "count AS group_size"
    )
