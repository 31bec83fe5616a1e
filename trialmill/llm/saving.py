"""Save and load trained language models, quality models and PII detectors for use in later jobs."""

import base64
import dataclasses
import io
import json
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from trialmill.errors import InvalidInputError
from trialmill.sources import files

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to any Spark-accessible storage as one JSON file with no executable code."""

    def encode_array(array: np.ndarray) -> str:
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        return base64.b64encode(buffer.getvalue()).decode()

    payload = {type(model).__name__: dataclasses.asdict(model)}
    files.write_text(spark, path, json.dumps(payload, default=encode_array))


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a `model_cls` instance written by `save_model`."""

    def decode(cls: type, value: dict | str):
        if not dataclasses.is_dataclass(cls):
            return np.load(io.BytesIO(base64.b64decode(value)))
        return cls(
            *(
                decode(field.type, value[field.name])
                for field in dataclasses.fields(cls)
            )
        )

    files.require(spark, path, "saved model")
    payload = json.loads(files.read_text(spark, path))
    if model_cls.__name__ not in payload:
        raise InvalidInputError(f"{path} holds no {model_cls.__name__}")
    return decode(model_cls, payload[model_cls.__name__])
