"""Base classes for dataclass pipeline stages, and model persistence helpers."""

import io
from dataclasses import fields

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from pricewright.runtime.storage import (
    is_write_complete,
    join_path,
    read_bytes,
    read_json,
    require_safe_to_overwrite,
    write_bytes,
    write_json,
)

_METADATA_PATH = "metadata/part-00000"


class Learner(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self):
        super().__init__()


class Stage(Model, MLReadable, MLWritable):
    """A fitted stage that keeps all state in its dataclass fields, which are saved as Parquet, NPY or JSON."""

    def __post_init__(self):
        super().__init__()

    def write(self) -> MLWriter:
        return _DataclassModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassModelReader(cls)


class _DataclassModelWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        model_cls = type(self.stage)
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}",
            "values": {},
            "arrays": [],
            "tables": [],
        }
        for name in (field.name for field in fields(self.stage)):
            value = getattr(self.stage, name)
            if isinstance(value, DataFrame):
                value.write.parquet(join_path(path, name))
                metadata["tables"].append(name)
            elif isinstance(value, np.ndarray):
                np.save(buffer := io.BytesIO(), value)
                write_bytes(spark, join_path(path, f"{name}.npy"), buffer.getvalue())
                metadata["arrays"].append(name)
            else:
                metadata["values"][name] = value
        write_json(spark, join_path(path, _METADATA_PATH), metadata)


class _DataclassModelReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = read_json(spark, join_path(path, _METADATA_PATH))
        state = metadata["values"]
        for name in metadata["arrays"]:
            state[name] = np.load(
                io.BytesIO(read_bytes(spark, join_path(path, f"{name}.npy")))
            )
        for name in metadata["tables"]:
            table_path = join_path(path, name)
            if not is_write_complete(spark, table_path):
                raise FileNotFoundError(f"{table_path} is absent or incomplete.")
            state[name] = spark.read.parquet(table_path)
        return self.kind(**state)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline model with all its stages, overwriting any existing model."""
    model.write().overwrite().save(
        require_safe_to_overwrite(spark, path, ("metadata", "stages"))
    )


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline model, or raise a ``FileNotFoundError`` that identifies the missing artifact."""
    try:
        return PipelineModel.load(path)
    except (AnalysisException, FileNotFoundError) as error:
        raise FileNotFoundError(
            f"The model at {path} is absent or lacks a piece: {error}"
        ) from error
