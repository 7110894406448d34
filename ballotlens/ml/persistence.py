"""Save and load stages through Spark ML's ``write().save(path)`` and ``load(path)``.

A stage is a dataclass whose fields are serialized to a single JSON manifest. Tables and native Spark ML models
are saved to subdirectories in Spark's own formats. The manifest is written last, so it marks a complete save.
"""

from __future__ import annotations

import json
from dataclasses import fields
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession

from ballotlens.sources.folders import exists
from ballotlens.sources.tables import inline_table

MANIFEST = "manifest"


class Stage(Params, MLWritable, MLReadable):
    """Base class for the library's estimators and models."""

    kinds: ClassVar[dict[str, type[Stage]]] = {}

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        Stage.kinds[cls.__name__] = cls

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        """Return a writer that saves this stage and everything nested in it."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a saved stage of this class or a subclass."""
        return _StageReader(cls)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a completely saved stage."""
    return exists(spark, f"{path}/{MANIFEST}/_SUCCESS")


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        manifest = json.dumps(self._describe(self.stage, path, "parts"))
        manifest_df = inline_table(
            self.sparkSession, [(manifest,)], "value string"
        ).coalesce(1)
        manifest_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).text(f"{path}/{MANIFEST}")

    def _describe(self, value: Any, root: str, subpath: str) -> Any:
        if isinstance(value, Stage):
            field_values = {
                field.name: getattr(value, field.name) for field in fields(value)
            }
            serialized = {
                name: self._describe(item, root, f"{subpath}/{name}")
                for name, item in field_values.items()
            }
            return {"stage": type(value).__name__, "fields": serialized}
        if isinstance(value, JavaModel):
            value.write().save(f"{root}/{subpath}")
            return {"spark_ml": type(value).__name__, "folder": subpath}
        if isinstance(value, pa.Table):
            self.sparkSession.createDataFrame(value).write.parquet(f"{root}/{subpath}")
            return {"sorted_by": value.column_names[0], "folder": subpath}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, list | tuple):
            return [
                self._describe(item, root, f"{subpath}/{index}")
                for index, item in enumerate(value)
            ]
        return value


class _StageReader(MLReader):
    def __init__(self, expected_type: type[Stage]) -> None:
        super().__init__()
        self.expected = expected_type

    def load(self, path: str) -> Stage:
        stage = self._restore(
            json.loads(self.sparkSession.read.text(f"{path}/{MANIFEST}").first().value),
            path,
        )
        if not isinstance(stage, self.expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.expected.__name__}."
            )
        return stage

    def _restore(self, value: Any, root: str) -> Any:
        match value:
            case {"stage": class_name, "fields": serialized}:
                return Stage.kinds[class_name](
                    **{
                        name: self._restore(item, root)
                        for name, item in serialized.items()
                    }
                )
            case {"spark_ml": class_name, "folder": subpath}:
                return getattr(classification, class_name).load(f"{root}/{subpath}")
            case {"sorted_by": sort_key, "folder": subpath}:
                return (
                    self.sparkSession.read.parquet(f"{root}/{subpath}")
                    .toArrow()
                    .sort_by(sort_key)
                )
            case {"array": elements}:
                return np.array(elements)
            case list():
                return [self._restore(item, root) for item in value]
        return value
