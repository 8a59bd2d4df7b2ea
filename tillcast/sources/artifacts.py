"""Model artifacts: fitted pipelines saved by name under the shared work folder.

A model fitted on a set of input tables is kept under a folder derived from those tables, so the
jobs that score with it (backtests, forecasts, scoring) load the model the training job saved
instead of fitting their own. Every training run saves a new version, which the scoring jobs then
load; metadata travels beside the model as a JSON table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillcast import __version__
from tillcast.session import work_folder
from tillcast.sources.versions import current_version, mark_ready, new_version


def model_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of the model ``name`` fitted on the tables in ``tables_dir`` by this version of
    the library (a new version never picks up a model fitted by an older one)."""
    key = f"{tables_dir.rstrip('/')}|{__version__}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return work_folder(spark, "models", digest, name)


def saved_model(spark: SparkSession, folder: str, name: str = "model") -> PipelineModel | None:
    """The newest complete version of the model in ``folder``, if there is one."""
    version = current_version(spark, folder)
    return model_of_version(version, name) if version else None


def model_of_version(version: str, name: str = "model") -> PipelineModel:
    """A model of the version that ``save_models`` returned, also once there are newer ones."""
    return PipelineModel.load(f"{version}/{name}")


def save_model(spark: SparkSession, model: PipelineModel, folder: str,
               metadata: DataFrame | None = None) -> str:
    """Save one fitted pipeline, see ``save_models``."""
    return save_models(spark, {"model": model}, folder, metadata)


def save_models(spark: SparkSession, models: dict[str, PipelineModel], folder: str,
                metadata: DataFrame | None = None) -> str:
    """Save fitted pipelines that belong together, with their metadata rows, as one new version and
    return its folder. Readers see the version once all of it is written; earlier versions stay."""
    version = new_version(folder)
    for name, model in models.items():
        model.write().save(f"{version}/{name}")
    if metadata is not None:
        metadata.write.mode("errorifexists").json(f"{version}/metadata")
    mark_ready(spark, version)
    return version


def load_or_fit(spark: SparkSession, folder: str,
                fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The newest model saved in ``folder``, fitting and saving it first when there is none."""
    if current_version(spark, folder) is None:
        save_model(spark, fit(), folder)
    return saved_model(spark, folder)
