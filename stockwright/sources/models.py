"""Persistence for trained models."""

from typing import TypeVar
from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import SparkSession

from stockwright.clock import now
from stockwright.sources.workspace import new_shared_path

Trained = TypeVar("Trained", bound=Model)


def save_and_reload_model(
    spark: SparkSession, model: Trained, output_dir: str | None, name: str
) -> Trained:
    """Save a model as a new version and return the reloaded copy.

    Scoring with the reloaded copy ensures that the saved model reproduces the published results.
    """
    model_path = f"{output_dir or new_shared_path(spark)}/{name}/{now():%Y%m%dT%H%M%S}_{uuid4().hex[:8]}"
    model.save(model_path)
    return type(model).load(model_path)
