"""Command-line interface for the corpus operators. Each command reads Parquet and requires a new output folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meteo_spark.llm import (
    attention_lm,
    decontamination,
    divergence,
    importance,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    sharding,
)
from meteo_spark.llm.web_archive import WebArchive
from meteo_spark.session import build_session
from meteo_spark.storage import SharedPath, scratch_scope

# A command returns the DataFrame to write, or None if it has already written its output in its own format.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def _archive(pages: DataFrame, options: argparse.Namespace) -> None:
    """Store pages as WARC files with a capture index."""
    WebArchive.write(pages, options.output)


def _fetch(requests: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Fetch from an archive the captures of each `url`, or without that column of each `host`."""
    archive = WebArchive(requests.sparkSession, options.archive)
    return (
        archive.fetch_urls(requests)
        if "url" in requests.columns
        else archive.fetch_domains(requests)
    )


def _extract(pages: DataFrame, _options: argparse.Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    return main_text.with_main_text(pages, main_text.fit_labeller(pages)).drop("html")


def _language(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's predicted language."""
    return language_id.with_language(
        docs,
        language_id.fit_identifier(
            _get_training_docs(docs, options), options.vocabulary
        ),
    )


def _score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's log10 probability under a self-attention model."""
    model = attention_lm.fit_attention_model(
        _get_training_docs(docs, options), options.vocabulary
    )
    return attention_lm.with_attention_score(docs, model)


def _filter(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike every language."""
    return divergence.drop_low_quality(
        docs, divergence.fit_references(_get_training_docs(docs, options))
    )


def _resample(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Draw documents that resemble a target corpus."""
    return importance.resample(
        docs, docs.sparkSession.read.parquet(options.target), options.count
    )


def _deduplicate(docs: DataFrame, _options: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark, or cut the passages out."""
    decontaminate = (
        decontamination.cut_contamination
        if options.cut
        else decontamination.drop_contaminated
    )
    return decontaminate(docs, docs.sparkSession.read.parquet(options.benchmark))


def _mix(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Repeat or thin the sources until their words follow the weights; a source without one is left out."""
    weights = [(source, float(weight)) for source, weight in options.weight]
    return mixing.mix(
        docs, docs.sparkSession.createDataFrame(weights, "source string, weight double")
    )


def _shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write the documents into shards of nearly equal bytes."""
    sharding.write_shards(sharding.with_shards(docs, options.shards), options.output)


def _get_training_docs(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return (
        docs.sparkSession.read.parquet(options.learn_from)
        if options.learn_from
        else docs
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m meteo_spark.llm",
        description="Turn raw text into training data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        return subparser

    def add_model_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--learn-from",
            metavar="PARQUET",
            help="documents to fit the model on, if not the input",
        )
        return subparser

    add_command("archive", _archive)
    add_command("fetch", _fetch).add_argument(
        "--archive", required=True, help="a folder that `archive` wrote"
    )
    add_command("extract", _extract)
    for model_parser in (
        add_model_command("language", _language),
        add_model_command("score", _score),
    ):
        model_parser.add_argument(
            "--vocabulary", help="a .tiktoken file; by default one in TOKENIZER_DIR"
        )
    add_model_command("filter", _filter)
    resample_parser = add_command("resample", _resample)
    resample_parser.add_argument("--target", required=True, metavar="PARQUET")
    resample_parser.add_argument(
        "--count", required=True, type=int, help="how many documents to draw"
    )
    add_command("deduplicate", _deduplicate)
    decontaminate_parser = add_command("decontaminate", _decontaminate)
    decontaminate_parser.add_argument("--benchmark", required=True, metavar="PARQUET")
    decontaminate_parser.add_argument(
        "--cut", action="store_true", help="keep the documents, without the passages"
    )
    add_command("mix", _mix).add_argument(
        "--weight",
        required=True,
        nargs=2,
        action="append",
        metavar=("SOURCE", "WEIGHT"),
    )
    add_command("shard", _shard).add_argument("--shards", type=int, default=40)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    options = _parser().parse_args(argv)
    spark = build_session()
    if SharedPath(spark, options.output).exists():
        raise SystemExit(f"{options.output} exists already")
    with scratch_scope():
        result = options.handler(spark.read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)
