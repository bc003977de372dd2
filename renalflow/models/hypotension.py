"""A hypotension risk model trained on ward data, and calibration of the service's model."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from renalflow.jobs.predictions import first_prediction_id, predictions_table
from renalflow.models.inputs import (
    PRE_TREATMENT_FEATURES,
    plausible_labs,
    session_inputs,
    with_drug_flags,
)
from renalflow.operators.joins import skew_join
from renalflow.operators.ordered import with_global_row_number
from renalflow.plans.labs import LAB_TESTS, as_features, lab_results_as_of
from renalflow.plans.prescriptions import DRUG_CLASSES
from renalflow.plans.sessions import active_sessions
from renalflow.reports.outcomes import LOW_SYSTOLIC_THRESHOLD, hypotension_outcomes
from renalflow.service.replies import SCORE_COLUMNS, cast_scores_to_string
from renalflow.session import checkpointed, get_scratch_path
from renalflow.sources.append_table import get_next_sequential_name
from renalflow.sources.folder import Folder
from renalflow.sources.source import Source, SourceLike, open_validated_source
from renalflow.sources.versioned_table import VersionedTable

RISK_INPUTS = (*PRE_TREATMENT_FEATURES, *LAB_TESTS, *DRUG_CLASSES)
# This model's category in the predictions table, distinct from the service's 'hypotension'.
RISK_CATEGORY = "session_hypotension"


def risk_inputs(spark: SparkSession, tables: Source) -> DataFrame:
    """Return one row per active session with `RISK_INPUTS`, all available before treatment."""
    labs = lab_results_as_of(
        plausible_labs(tables), active_sessions(tables.read("hd_sessions"))
    )
    features_df = with_drug_flags(spark, tables, as_features(labs))
    sessions = skew_join(
        session_inputs(spark, tables), features_df, ["patientid", "day"], "left"
    )
    return sessions.select("hdid", "day", "chartid", "hddate", *RISK_INPUTS)


def train_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit an L1-regularized logistic regression of `label` on mean-imputed `RISK_INPUTS`.

    The threshold is the training event rate, which maximizes sensitivity plus specificity for a
    calibrated model. One example per class with all-null features is added as a prior, which
    keeps the fit finite when the training data has no events.
    """
    prior_df = train_df.sparkSession.sql("SELECT explode(array(0, 1)) AS label")
    train_df = train_df.unionByName(prior_df, allowMissingColumns=True)
    mean_exprs = (f"coalesce(avg({name}), 0)" for name in RISK_INPUTS)
    count, event_rate, *means = train_df.selectExpr(
        "count(*)", "avg(label)", *mean_exprs
    ).first()
    impute_exprs = (
        f"coalesce({name}, {mean!r}D) AS x_{name}"
        for name, mean in zip(RISK_INPUTS, means)
    )
    # Set the penalty to a coefficient's sampling error, so features must beat chance to be selected.
    standard_error = (event_rate * (1 - event_rate) / count) ** 0.5
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"x_{name}" for name in RISK_INPUTS], outputCol="features"
        ),
        LogisticRegression(
            regParam=standard_error, elasticNetParam=1, threshold=event_rate, maxIter=25
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_risk(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Add `probability`, `threshold` and `result` to the output of `risk_inputs`."""
    score_cols = {
        "probability": vector_to_array(col("probability"))[1],
        "threshold": lit(model.stages[-1].getThreshold()),
    }
    scored_df = model.transform(sessions).withColumns(score_cols)
    return scored_df.selectExpr(
        *sessions.columns, *score_cols, "int(probability >= threshold) AS result"
    )


def hypotension_risk_model(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    train_before: date = date(2024, 2, 28),
) -> DataFrame:
    """Train a classifier for charted hypotension and score sessions from `train_before` onward.

    Each call saves a new model version under `<target>/risk_models`, reloads it for scoring, and
    appends the scores to the predictions table with the chart id and check-in time.
    """
    tables = open_validated_source(spark, source)
    target = target or get_scratch_path(spark, "models")
    labels = (
        tables.read("manual_vitals")
        .filter("systolic > 0")
        .groupBy("hdid")
        .agg(expr(f"int(min(systolic) < {LOW_SYSTOLIC_THRESHOLD}) AS label"))
    )
    examples = checkpointed(risk_inputs(spark, tables).join(labels, "hdid"))
    is_train = col("day") < train_before

    models_dir = Folder(spark, f"{target}/risk_models")
    model_name = get_next_sequential_name(
        "risk_model_", models_dir.glob("risk_model_*")
    )
    train_risk_model(examples.filter(is_train)).save(models_dir.path(model_name))
    scores = score_risk(
        PipelineModel.load(models_dir.path(model_name)), examples.filter(~is_train)
    )

    scores = with_global_row_number(
        scores, ["hddate", "hdid"], "id", first_prediction_id(spark, target, model_name)
    )
    predictions = cast_scores_to_string(scores).selectExpr(
        "id",
        "string(NULL) AS patientid",
        "nvl(chartid, '') AS patientuuid",
        f"'{RISK_CATEGORY}' AS category",
        *SCORE_COLUMNS,
        "hddate AS predictiondate",
    )
    predictions_table(spark, target).append(predictions, model_name)
    return scores.select("hdid", "label", "probability", "threshold", "result")


def hypotension_recalibration(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    levels: int = 1024,
) -> DataFrame:
    """Write and return a monotonic mapping from the service's probability to the observed rate.

    Probabilities are first grouped into bins of width 1 / `levels`, which bounds the input size
    of the isotonic regression. Each bin is weighted by its row count.
    """
    schema = "level int, row_count bigint, events bigint, calibrated double"
    table = VersionedTable(
        spark, f"{target or get_scratch_path(spark, 'models')}/calibration", schema
    )
    bin_counts = checkpointed(
        hypotension_outcomes(spark, open_validated_source(spark, source))
        .filter("probability BETWEEN 0 AND 1")
        .groupBy(expr(f"int(floor(probability * {levels:d})) AS level"))
        .agg(expr("count(*) AS row_count"), expr("count_if(event) AS events"))
        .selectExpr("*", "double(level) AS features", "events / row_count AS label")
    )
    regression = IsotonicRegression(weightCol="row_count", predictionCol="calibrated")
    table.replace(regression.fit(bin_counts).transform(bin_counts))
    return table.read()
