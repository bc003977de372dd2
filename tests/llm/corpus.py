"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at wh ly".split(),
    "south": "os as ar ción ue do ra ñ ez mi ci ja".split(),
    "east": "ст но то на ен ов ни ра во ко".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def sentence(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language)).capitalize() + "."


def generate_text(
    rng: random.Random, num_sentences: int, language: str = "north"
) -> str:
    return " ".join(
        sentence(rng, rng.randint(6, 14), language) for _ in range(num_sentences)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
