"""Persist trained models as small Parquet tables so that they can be reused across corpora.

Each table has one row per model field, serialized as a NumPy array or as JSON. Loading never executes stored code.
"""

import io
import json
from typing import TypeVar

import numpy as np
from pyspark.sql import Row, SparkSession

from basketmine.llm.decision_list import Condition, DecisionList
from basketmine.llm.language_id import LanguageModel
from basketmine.llm.toxicity import ToxicityModel
from basketmine.sources.tables import from_rows, require_columns

Model = TypeVar("Model", DecisionList, LanguageModel, ToxicityModel)

_COLUMNS = {"kind": "string", "field": "string", "array": "binary", "json": "string"}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory."""
    fields = [
        (type(model).__name__, name, *_encode(value))
        for name, value in vars(model).items()
    ]
    from_rows(spark, fields, **_COLUMNS).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raises an error for any other table or a different model class."""
    table = spark.read.parquet(path)
    require_columns(table, *_COLUMNS)
    rows = table.filter(table.kind == model_class.__name__).collect()
    if not rows:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    fields = {row.field: _decode(row) for row in rows}
    if model_class is DecisionList:
        return DecisionList(
            [[Condition(*condition) for condition in rule] for rule in fields["rules"]]
        )
    return model_class(**fields)


def _encode(value: object) -> tuple[bytes | None, str | None]:
    if not isinstance(value, np.ndarray):
        return None, json.dumps(value)
    buffer = io.BytesIO()
    np.save(buffer, value)
    return buffer.getvalue(), None


def _decode(row: Row) -> object:
    return json.loads(row.json) if row.array is None else np.load(io.BytesIO(row.array))
