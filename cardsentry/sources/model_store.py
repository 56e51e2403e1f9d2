"""Save and load fitted models as JSON and Parquet, including everything needed for scoring."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from cardsentry.errors import MissingDataError
from cardsentry.operators.forest import NODE_SCHEMA, IsolationForest
from cardsentry.operators.logistic import LogisticModel, Model, Scorecard
from cardsentry.operators.preparation import Encoding, Scaling
from cardsentry.sources.files import Folder
from cardsentry.sources.outputs import VersionedOutput

log = logging.getLogger(__name__)

_SCALING = "scaling.json"
_LOGISTIC = "logistic.json"
_FOREST = "forest.json"
_FOREST_NODES = "forest_nodes"


def save_scaling(spark: SparkSession, scaling: Scaling, model_dir: str) -> None:
    """Save scaling parameters with their category levels, column order and time gap imputation value."""
    _save(spark, model_dir, _SCALING, {"scaling": asdict(scaling)})


def load_scaling(spark: SparkSession, model_dir: str) -> Scaling:
    """Load the scaling parameters saved by ``save_scaling``."""
    return _load(spark, model_dir, _SCALING)["scaling"]


def save_logistic(spark: SparkSession, model: LogisticModel, model_dir: str) -> None:
    """Save coefficients, scaling, category levels, column order, gap imputation value and threshold in one file."""
    _save(spark, model_dir, _LOGISTIC, asdict(model))


def load_logistic(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load the model saved by ``save_logistic``."""
    return LogisticModel(**_load(spark, model_dir, _LOGISTIC))


def save_forest(spark: SparkSession, forest: IsolationForest, model_dir: str) -> None:
    """Save an isolation forest's nodes as Parquet and its scaling parameters as JSON."""
    VersionedOutput(spark, model_dir, _FOREST_NODES).replace(forest.nodes.write.parquet)
    _save(spark, model_dir, _FOREST, {"scaling": asdict(forest.scaling)})


def load_forest(spark: SparkSession, model_dir: str) -> IsolationForest:
    """Load the isolation forest saved by ``save_forest``."""
    params = _load(spark, model_dir, _FOREST)
    nodes_df = spark.read.schema(NODE_SCHEMA).parquet(
        VersionedOutput(spark, model_dir, _FOREST_NODES).path()
    )
    return IsolationForest(nodes=nodes_df, **params)


def serialize_model(model: Model) -> dict:
    """Convert a fitted model or predefined scorecard to a JSON-serializable dict."""
    return asdict(model)


def deserialize_model(params: dict) -> Model:
    """Rebuild a model from the output of ``serialize_model``."""
    return (
        LogisticModel(**_deserialize_scaling(params))
        if "scaling" in params
        else Scorecard(**params)
    )


def _save(spark: SparkSession, model_dir: str, filename: str, params: dict) -> None:
    Folder(spark, model_dir).write_text(filename, json.dumps(params, indent=2))
    log.info("saved %s in %s", filename, model_dir)


def _load(spark: SparkSession, model_dir: str, filename: str) -> dict:
    folder = Folder(spark, model_dir)
    if not folder.has(filename):
        raise MissingDataError(f"there is no {filename} in {model_dir}")
    return _deserialize_scaling(json.loads(folder.read_text(filename)))


def _deserialize_scaling(params: dict) -> dict:
    scaling = params["scaling"]
    return params | {
        "scaling": Scaling(**scaling | {"encoding": Encoding(**scaling["encoding"])})
    }
