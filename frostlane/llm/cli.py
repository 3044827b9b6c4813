"""Run one corpus operator over a corpus folder, or train a model once and apply it anywhere."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from frostlane.errors import FrostlaneError
from frostlane.llm.corpus import read_table
from frostlane.llm.credentials import scan_secrets, secret_inventory
from frostlane.llm.decontamination import benchmark_exposure, find_contamination
from frostlane.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from frostlane.llm.models import Model, load_model, save_model
from frostlane.llm.near_duplicates import find_duplicate_classes
from frostlane.llm.packing import pack_documents, build_training_sequences
from frostlane.llm.pii import bootstrap_labels, find_pii
from frostlane.llm.quality import ablations, apply_policy, build_quality_metrics
from frostlane.llm.suffix_tree import SuffixTree, fit_suffix_tree, score_texts
from frostlane.llm.tagger import Tagger, train_tagger
from frostlane.llm.urls import (
    SITE_RULES,
    UrlModel,
    classify_urls,
    label_by_terms,
    train_url_model,
)
from frostlane.llm.warc import write_warc
from frostlane.session import build_session

TableReader = Callable[[str], DataFrame]

OPERATORS: dict[str, Callable[[TableReader], DataFrame]] = {
    "quality": lambda read: apply_policy(build_quality_metrics(read("documents"))),
    "ablations": lambda read: ablations(build_quality_metrics(read("documents"))),
    "duplicates": lambda read: find_duplicate_classes(read("documents")),
    "contamination": lambda read: find_contamination(
        read("documents"), read("benchmark")
    ),
    "exposure": lambda read: benchmark_exposure(read("documents"), read("benchmark")),
    "secrets": lambda read: scan_secrets(read("documents")),
    "secret-inventory": lambda read: secret_inventory(read("documents")),
    "sequences": lambda read: build_training_sequences(
        pack_documents(read("documents"))
    ),
}

TRAINERS: dict[str, Callable[[TableReader], Model]] = {
    "pii": lambda read: train_tagger(bootstrap_labels(read("documents"))),
    "language": lambda read: train_language_model(read("documents")),
    "urls": lambda read: train_url_model(label_by_terms(read("pages"))),
    "suffix-tree": lambda read: fit_suffix_tree(read("documents")),
}

APPLIERS: dict[type, Callable[[TableReader, Model], DataFrame]] = {
    Tagger: lambda read, model: find_pii(read("documents"), model),
    LanguageModel: lambda read, model: identify_languages(read("documents"), model),
    UrlModel: lambda read, model: classify_urls(read("pages"), model, SITE_RULES),
    SuffixTree: lambda read, model: score_texts(read("documents"), model),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `FrostlaneError`."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"corpus {args.command}", args.local_cores)
    read = partial(read_table, spark, args.corpus)
    try:
        match args.command:
            case "run":
                OPERATORS[args.operator](read).write.parquet(args.output)
            case "train":
                save_model(spark, TRAINERS[args.kind](read), args.output)
            case "apply":
                model = load_model(spark, args.model)
                APPLIERS[type(model)](read, model).write.parquet(args.output)
            case "archive":
                write_warc(read("pages"), args.output)
    except FrostlaneError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--corpus", required=True, help="the folder with the input tables"
    )
    shared.add_argument("--output", required=True, help="a new folder for the result")
    shared.add_argument(
        "--local-cores", type=int, help="run here instead of on a cluster"
    )
    parser = argparse.ArgumentParser("frostlane.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    add_cmd = partial(subparsers.add_parser, parents=[shared])
    add_cmd("run", help="write an operator's result").add_argument(
        "operator", choices=OPERATORS
    )
    add_cmd("train", help="fit a model and store it").add_argument(
        "kind", choices=TRAINERS
    )
    add_cmd("apply", help="write a stored model's result").add_argument(
        "model", help="its folder"
    )
    add_cmd("archive", help="write the pages as WARC files")
    return parser
