"""Read and write factor models in MLlib's native format, which any Spark application can load.

A model directory contains ``metadata``, ``userFactors`` and ``itemFactors``, with 32-bit ids.
Exports add ``idMapping``, which MLlib ignores. It stores ``side``, ``id`` and ``full_id`` for
every id outside the 32-bit range.
"""

import json
import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from reelrank.operators.mllib import map_ids_to_int32
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import create_local_dataframe
from reelrank.runtime import run_concurrently
from reelrank.sources.filesystem import FileSystem

# The class name, parameters and subdirectories that MLlib expects in a saved ALS model.
_MODEL_CLASS = "org.apache.spark.ml.recommendation.ALSModel"
_PARAMETERS = {"userCol": "userId", "itemCol": "movieId", "coldStartStrategy": "drop"}
_DEFAULT_PARAMETERS = {"predictionCol": "prediction", "blockSize": 4096}
_VECTOR_PARTS = {"user": "userFactors", "movie": "itemFactors"}

_MAPPING_SCHEMA = "id int, full_id bigint"


class MllibFolder:
    """A model directory compatible with ``ALSModel.save`` and ``ALSModel.load``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the metadata and both factor tables exist, with no write in progress."""
        listings = (
            self._names(subdir) for subdir in ("metadata", *_VECTOR_PARTS.values())
        )
        return all(
            any(map(_is_data_file, names)) and "_temporary" not in names
            for names in listings
        )

    def rank(self) -> int:
        """Read the model rank (factor vector dimension) from the metadata."""
        if not self.is_complete():
            raise FileNotFoundError(f"{self.path} holds no complete model")
        names = filter(_is_data_file, self._names("metadata"))
        text = "".join(
            self._files.read_text(f"{self.path}/metadata/{name}") for name in names
        )
        metadata = json.loads(text)
        if metadata["class"] != _MODEL_CLASS:
            raise ValueError(
                f"{self.path} holds a {metadata['class']}, not a factor model"
            )
        return metadata["rank"]

    def vectors(self, side: str) -> DataFrame:
        """Read user or movie factors: ``entity_id``, ``folder_id``, ``renumbered``, ``features``.

        ``entity_id`` is the original id, and ``folder_id`` is the stored 32-bit id.
        """
        factors = self._read(
            f"{self.path}/{_VECTOR_PARTS[side]}", "id int, features array<float>"
        )
        if self._files.exists(mapping_path := _mapping_path(self.path, side)):
            mapping = self._read(mapping_path, _MAPPING_SCHEMA)
        else:
            mapping = create_local_dataframe(self._spark, [], _MAPPING_SCHEMA)
        return factors.join(mapping, "id", "left").select(
            coalesce("full_id", "id").alias("entity_id"),
            col("id").alias("folder_id"),
            isnotnull("full_id").alias("renumbered"),
            "features",
        )

    def load(self) -> FactorModel:
        """Load the model with its original ids, without modifying the directory."""
        rank = self.rank()
        factor_dfs = (
            self.vectors(s).withColumnRenamed("entity_id", f"{s}_id")
            for s in _VECTOR_PARTS
        )
        return FactorModel(*factor_dfs, rank)

    def export(self, model: FactorModel) -> None:
        """Save ``model`` to the directory, replacing any existing model.

        The model is first written in full to a staging directory. Existing model subdirectories
        are then moved to ``_superseded`` and the new ones are moved into place. The metadata is
        moved out first and in last, so an interrupted swap leaves a directory that fails to load
        rather than a mix of two models.
        """
        uid = f"ALS_{uuid.uuid4().hex[:12]}"
        staging_dir = f"{self.path}/_drafts/{uid}"
        backup_dir = f"{self.path}/_superseded/by_{uid}"
        write_tasks = (
            partial(self._write_side, model, side, staging_dir)
            for side in _VECTOR_PARTS
        )
        run_concurrently(self._spark, *write_tasks)
        metadata = {
            "class": _MODEL_CLASS,
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": self._spark.version,
            "uid": uid,
            "paramMap": _PARAMETERS,
            "defaultParamMap": _DEFAULT_PARAMETERS,
            "rank": model.rank,
        }
        self._files.create_text(
            f"{staging_dir}/metadata/part-00000", json.dumps(metadata) + "\n"
        )

        subdirs = ["metadata", "idMapping", *_VECTOR_PARTS.values()]
        for subdir in subdirs:
            if self._files.exists(f"{self.path}/{subdir}"):
                self._files.move(f"{self.path}/{subdir}", f"{backup_dir}/{subdir}")
        for subdir in reversed(subdirs):
            self._files.move(f"{staging_dir}/{subdir}", f"{self.path}/{subdir}")

    def _write_side(self, model: FactorModel, side: str, model_dir: str) -> None:
        factors = getattr(model, f"{side}_factors").withColumnRenamed(
            f"{side}_id", "full_id"
        )
        map_ids_to_int32(factors).write.parquet(_mapping_path(model_dir, side))
        mapping = self._read(_mapping_path(model_dir, side), _MAPPING_SCHEMA)
        factors.join(mapping, "full_id", "left").select(
            coalesce("id", "full_id").cast("int").alias("id"), "features"
        ).write.parquet(f"{model_dir}/{_VECTOR_PARTS[side]}")

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)

    def _names(self, subdir: str) -> list[str]:
        return self._files.list_names(f"{self.path}/{subdir}")


def _mapping_path(model_dir: str, side: str) -> str:
    return f"{model_dir}/idMapping/side={side}"


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))
