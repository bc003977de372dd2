"""Parse, validate and flatten the service's nested replies into one row per subject and model.

A reply is an array of objects that map a patient or chart id to four maps keyed by model index:

    [{"ID": {"prediction": {"model": {"0": "name"}, "predict": {"0": 1.0},
                            "probability": {"0": 0.8}, "threshold": {"0": 0.4}}}}]

Unknown keys are ignored, and duplicate keys take the last value. Each reply is parsed and
validated within its own row, so rejecting a whole reply needs no shuffle.
"""

from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from renalflow.functions.json_values import (
    json_array,
    json_member,
    json_members,
    json_number,
    json_object,
    json_string,
)
from renalflow.functions.numbers import null_if_not_finite, number_text
from renalflow.service.usual_replies import parse_standard_reply


class ParseOptions(NamedTuple):
    """Parser options for case-insensitive keys and quoted numbers."""

    any_case: bool
    quoted_numbers: bool


LENIENT = ParseOptions(any_case=True, quoted_numbers=True)
STRICT = ParseOptions(any_case=False, quoted_numbers=False)

# The four maps in each answer; the last three become the columns in SCORE_COLUMNS.
MAP_NAMES = ("model", "predict", "probability", "threshold")
SCORE_COLUMNS = ("result", "probability", "threshold")

_HTTP_SUCCESS_CONDITION = "http_status BETWEEN 200 AND 299"

PREDICTIONS_TYPE = (
    "array<struct<element_no int, subject string, model_index string, category string, "
    "result double, probability double, threshold double, problem string>>"
)


def with_outcome(replies_df: DataFrame, is_receipt: Column | None = None) -> DataFrame:
    """Add `outcome` and the parsed array `elements` to rows with `http_status` and `body`.

    The outcome is the first match among 'no_answer', 'http_error', 'accepted' (`is_receipt` is
    true, so the body is ignored), 'empty', 'answered' and 'unreadable'.
    """
    is_receipt = lit(False) if is_receipt is None else is_receipt
    return _with_outcome(replies_df, when(is_receipt, "accepted"))


def with_predictions(replies_df: DataFrame, dialect: ParseOptions) -> DataFrame:
    """Add `outcome`, all parseable `predictions`, and the first validation error as `fault`.

    Each prediction's `problem` is 'missing' if a score is absent, or 'not_number' if one is not
    numeric. Only non-standard replies fall back to level-by-level parsing.
    """
    fast_path, answers, result_columns = _get_parser_expressions(
        replies_df.sparkSession.sparkContext, dialect
    )
    known_outcome = when(isnotnull("usual"), "answered")
    classified_df = _with_outcome(
        replies_df.withColumn("usual", fast_path), known_outcome
    )
    validated_df = classified_df.withColumn("answers", answers).withColumns(
        result_columns
    )
    return validated_df.drop("usual", "elements", "answers")


def reject_invalid_replies(validated_df: DataFrame) -> DataFrame:
    """Set `outcome` to 'refused' and `predictions` to null for replies with a `fault`."""
    return validated_df.withColumns(
        {
            "outcome": expr("IF(fault IS NULL, outcome, 'refused')"),
            "predictions": expr("IF(fault IS NULL, predictions, NULL)"),
        }
    )


def unpivot_predictions(validated_df: DataFrame, *select_exprs: str) -> DataFrame:
    """Return one row per prediction, with `select_exprs` first. Duplicate subjects are kept."""
    # An inner explode would duplicate the parsing expressions in a filter for empty arrays.
    return validated_df.selectExpr(*select_exprs, "inline_outer(predictions)").filter(
        "element_no IS NOT NULL"
    )


def cast_scores_to_string(predictions_df: DataFrame) -> DataFrame:
    """Convert the three score columns to the string format used by the predictions table."""
    formatted_df = predictions_df.withColumn(
        "_texts", transform(array(*SCORE_COLUMNS), number_text)
    )
    scores = {
        score: expr(f"_texts[{index}]") for index, score in enumerate(SCORE_COLUMNS)
    }
    return formatted_df.withColumns(scores).drop("_texts")


def _with_outcome(replies_df: DataFrame, known_outcome: Column) -> DataFrame:
    """Add `elements` and `outcome`, parsing only successful replies with no `known_outcome`."""
    early_outcome = (
        when(expr("http_status IS NULL"), "no_answer")
        .when(~expr(_HTTP_SUCCESS_CONDITION), "http_error")
        .otherwise(known_outcome)
    )
    size = array_size("elements")
    body_outcome = (
        when(size == 0, "empty").when(size > 0, "answered").otherwise("unreadable")
    )
    parsed_df = replies_df.withColumn(
        "elements", when(early_outcome.isNull(), json_array("body"))
    )
    return parsed_df.withColumn("outcome", coalesce(early_outcome, body_outcome))


@lru_cache(maxsize=4)
def _get_parser_expressions(
    context: SparkContext, dialect: ParseOptions
) -> tuple[Column, Column, dict]:
    """Return the parser expressions, cached per `context` because they take a second to build."""
    predictions = flatten(
        transform("answers", lambda answer: _extract_predictions(answer, dialect))
    )
    errors = array_compact(
        transform("answers", lambda answer: _get_validation_error(answer, dialect))
    )
    has_non_object = exists(
        "elements", lambda element: element.isNull() | ~element.startswith("{")
    )
    result_columns = {
        "predictions": coalesce("usual", predictions),
        "fault": when(has_non_object, "not_an_object").otherwise(get(errors, 0)),
    }
    fast_path = when(expr(_HTTP_SUCCESS_CONDITION), parse_standard_reply(col("body")))
    return fast_path, _parse_answers(col("elements"), dialect), result_columns


def _parse_answers(elements: Column, dialect: ParseOptions) -> Column:
    """Parse each element's subjects into `element_no`, `subject`, four `maps` and raw `texts`."""

    def get_member(members: Column, name: Column) -> Column:
        return json_member(members, name, dialect.any_case)

    def parse_subject(subject: Column, element_no: Column) -> Column:
        prediction = get_member(json_members(subject["value"]), lit("prediction"))
        return struct(
            element_no.alias("element_no"),
            json_string(subject["key"]).alias("subject"),
            json_members(prediction).alias("prediction"),
        )

    def parse_element(element: Column, element_no: Column) -> Column:
        subjects = coalesce(map_entries(json_object(element)), array())
        return transform(subjects, lambda subject: parse_subject(subject, element_no))

    def with_texts(answer: Column) -> Column:
        texts = transform(
            lit(list(MAP_NAMES)), lambda name: get_member(answer["prediction"], name)
        )
        return answer.withField("texts", texts)

    def with_maps(answer: Column) -> Column:
        return answer.withField("maps", transform(answer["texts"], json_object))

    answers = flatten(transform(elements, parse_element))
    return transform(transform(answers, with_texts), with_maps)


def _extract_predictions(answer: Column, dialect: ParseOptions) -> Column:
    """Return one struct per model index, or an empty array if the answer has no model map."""
    models = answer["maps"][0]
    score_maps = F.slice(answer["maps"], 2, len(SCORE_COLUMNS))

    def parse_number(value: Column) -> Column:
        return json_number(value, dialect.quoted_numbers)

    def build_prediction(model: Column) -> Column:
        index = model["key"]
        has_missing_score = exists(
            score_maps, lambda m: m.isNull() | ~map_contains_key(m, index)
        )
        has_invalid_score = exists(
            score_maps, lambda m: m[index].isNotNull() & parse_number(m[index]).isNull()
        )
        return struct(
            answer["element_no"].alias("element_no"),
            answer["subject"].alias("subject"),
            json_string(index).alias("model_index"),
            json_string(model["value"]).alias("category"),
            *(
                parse_number(answer["maps"][n][index]).alias(score)
                for n, score in enumerate(SCORE_COLUMNS, 1)
            ),
            when(has_missing_score, "missing")
            .when(has_invalid_score, "not_number")
            .alias("problem"),
        )

    return transform(coalesce(map_entries(models), array()), build_prediction)


def _get_validation_error(answer: Column, dialect: ParseOptions) -> Column:
    """Return the answer's first validation error, or null if it is valid for storage."""
    models = answer["maps"][0]
    score_maps = F.slice(answer["maps"], 2, len(SCORE_COLUMNS))

    def is_invalid_name(value: Column) -> Column:
        return value.isNotNull() & json_string(value).isNull()

    def is_invalid_score(value: Column) -> Column:
        float_value = json_number(value, dialect.quoted_numbers).cast("float")
        return value.isNotNull() & null_if_not_finite(float_value).isNull()

    def has_missing_index(scores: Column) -> Column:
        return exists(
            map_keys(models),
            lambda key: scores.isNull() | ~map_contains_key(scores, key),
        )

    return (
        when(answer["prediction"].isNull(), "no_prediction")
        .when(models.isNull(), "no_model")
        .when(
            exists(answer["texts"], lambda text: ~text.startswith("{")), "not_an_object"
        )
        .when(exists(map_values(models), is_invalid_name), "bad_model_name")
        .when(
            exists(score_maps, lambda m: exists(map_values(m), is_invalid_score)),
            "bad_number",
        )
        .when(exists(score_maps, has_missing_index), "missing_index")
    )
