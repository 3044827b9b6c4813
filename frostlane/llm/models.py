"""Save and load trained models for reuse across corpora.

Each model is stored in a folder. `model.json` holds the weights as plain numbers, so loading a
model never executes stored code. Tables that grow with the training corpus are written alongside it
as Parquet. The JSON file is renamed into place last and acts as the commit marker: a folder without
it contains no model, and the save can be retried.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from frostlane.errors import StoreError
from frostlane.llm.boosting import BoostedTrees, Split
from frostlane.llm.contexts import SMALL_ROW_GROUPS
from frostlane.llm.language import LanguageModel
from frostlane.llm.recurrent import Gru, Lstm, BidirectionalRnn, TrainingConfig
from frostlane.llm.suffix_tree import SuffixTree
from frostlane.llm.tagger import Tagger
from frostlane.llm.urls import UrlModel
from frostlane.sources.files import Location, ManagedFolder

Model = Tagger | LanguageModel | UrlModel | SuffixTree

METADATA_FILE = "model.json"

# Weights depend on how text is encoded as symbols, hashes and features. Bump when that changes.
FORMAT_VERSION = 1


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model to a folder on any Spark-accessible file system. Never overwrites a model."""
    target = Location(spark, folder)
    if (target / METADATA_FILE).exists():
        raise StoreError(f"{target.uri} already holds a model")
    content = json.dumps(
        {"format": FORMAT_VERSION, **_serialise_model(spark, model, target)}
    )
    (target / METADATA_FILE).create_text(
        content, staging=ManagedFolder(spark, target.uri, "pending")
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model, which produces the same results as the original."""
    source = Location(spark, folder)
    if not (source / METADATA_FILE).exists():
        raise StoreError(f"{source.uri} holds no finished model")
    metadata = json.loads((source / METADATA_FILE).read_text())
    if metadata.get("format") != FORMAT_VERSION:
        raise StoreError(
            f"{source.uri} is not in model format {FORMAT_VERSION}; train it again"
        )

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet((source / metadata[name]).uri)

    match metadata["kind"]:
        case "pii":
            return Tagger(
                tuple(metadata["kinds"]),
                tuple(metadata["min_lengths"]),
                _deserialise_network(Lstm, metadata["weights"]),
                np.array(metadata["transitions"], np.float32),
            )
        case "language":
            return LanguageModel(
                tuple(metadata["languages"]),
                _deserialise_network(Gru, metadata["weights"]),
            )
        case "urls":
            trees = BoostedTrees(tuple(map(_deserialise_tree, metadata["trees"])))
            rare_suffixes = (
                read_table("rare_suffixes") if metadata.get("rare_suffixes") else None
            )
            return UrlModel(trees, tuple(metadata["suffixes"]), rare_suffixes)
        case "suffix-tree":
            if not isinstance(metadata["states"], str):
                raise StoreError(f"{source.uri} has no table of states; train it again")
            if "counts" not in metadata:
                raise StoreError(
                    f"{source.uri} has no table of packed counts; train it again"
                )
            return SuffixTree(
                read_table("states"), read_table("counts"), metadata["train_tokens"]
            )
    raise StoreError(f"{source.uri} holds an unknown kind of model: {metadata['kind']}")


def _serialise_model(spark: SparkSession, model: Model, target: Location) -> dict:
    """Convert a model to plain values, writing its tables under `target` and recording names."""

    def write_table(df: DataFrame, label: str, **options: str | int) -> str:
        table_dir = ManagedFolder(spark, target.uri, label)
        df.write.options(**options).parquet(table_dir.uri)
        return table_dir.name

    match model:
        case Tagger():
            return {
                "kind": "pii",
                "kinds": model.kinds,
                "min_lengths": model.min_lengths,
                "weights": _weights(model.network),
                "transitions": model.transitions.tolist(),
            }
        case LanguageModel():
            weights = _weights(model.network)
            return {
                "kind": "language",
                "languages": model.languages,
                "weights": weights,
            }
        case UrlModel():
            rare_df = model.rare_suffixes
            return {
                "kind": "urls",
                "suffixes": model.suffixes,
                "rare_suffixes": (
                    None if rare_df is None else write_table(rare_df, "suffixes")
                ),
                **asdict(model.trees),
            }
        case SuffixTree():
            return {
                "kind": "suffix-tree",
                "states": write_table(model.states, "states"),
                "counts": write_table(model.counts, "counts", **SMALL_ROW_GROUPS),
                "train_tokens": model.train_tokens,
            }
    raise TypeError(f"{type(model).__name__} is not a model")


def _weights(network: BidirectionalRnn) -> list:
    return [param.tolist() for param in network.parameters]


def _deserialise_network(
    cell: type[Lstm] | type[Gru], weights: list
) -> BidirectionalRnn:
    network = BidirectionalRnn(
        cell, classes=len(weights[-1]), training=TrainingConfig()
    )
    network.parameters = [np.array(param, np.float32) for param in weights]
    return network


def _deserialise_tree(node: dict | float) -> Split | float:
    if not isinstance(node, dict):
        return node
    return Split(
        node["feature"],
        node["threshold"],
        _deserialise_tree(node["at_most"]),
        _deserialise_tree(node["above"]),
    )
