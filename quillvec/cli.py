"""Command-line interface: ``python -m quillvec JOB ...``. Arguments are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from quillvec.jobs import embedding, sentiment, store, streams
from quillvec.plans import (
    classification,
    exploration,
    steps,
    storage,
    text,
    training,
    vocabulary,
)
from quillvec.session import build_session
from quillvec.sources.tables import write_table

QUERIES = {
    name: query
    for module in (
        text,
        vocabulary,
        steps,
        training,
        storage,
        classification,
        exploration,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query on a directory of standard tables, and write its result if an output path is given."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}; choose one of {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    return result if output_path is None else write_table(result, output_path)


JOBS = {
    "query": run_query,
    "classify-jointly": sentiment.classify_jointly,
    "classify-pretrained": sentiment.classify_pretrained,
    "publish-reviews": sentiment.publish_reviews,
    "classify-stored": sentiment.classify_stored,
    "score-reviews": sentiment.score_reviews,
    "train-from-scratch": embedding.train_from_scratch,
    "train-from-model": embedding.train_from_model,
    "train-hierarchical": embedding.train_with_tree,
    "fine-tune": embedding.fine_tune,
    "adapt-output": embedding.adapt_output_weights,
    "embed-frozen": embedding.embed_frozen,
    "embed-with-context": embedding.embed_with_context,
    "pretrain-words": embedding.pretrain_words,
    "pretrain-and-embed": embedding.pretrain_and_embed,
    "rate-words": embedding.rate_words,
    "extend-model": embedding.extend_model,
    "export-state": embedding.export_state,
    "check-vectors": store.check_vectors,
    "merge-blocks": store.merge_blocks,
    "refresh-vectors": store.refresh,
    "stream-ingest": streams.ingest_reviews,
    "stream-vocabulary": streams.count_vocabulary,
    "stream-unknown-words": streams.watch_unknown_words,
    "stream-embed": streams.embed_arrivals,
    "stream-upsert": streams.upsert_arrivals,
    "stream-error-rates": streams.track_error_rates,
    "stream-train": streams.train_on_arrivals,
}


def _get_parameters(target: Callable) -> list[tuple[str, type, object]]:
    """Return ``(name, type, default)`` for each parameter except ``spark``, unwrapping optional types."""
    hints = get_type_hints(target)
    parameters = (
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    )
    return [
        (
            param.name,
            (*get_args(hints[param.name]), hints[param.name])[0],
            param.default,
        )
        for param in parameters
    ]


def _option_prefix(name: str) -> str:
    """Return the prefix that distinguishes word-training options from document-training options."""
    return "word_" if name == "word_settings" else ""


def _add_argument(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=kind)
    else:
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if kind is bool
            else {"type": kind}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **type_kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, expanding settings dataclasses into one argument per field."""
    parser = argparse.ArgumentParser(
        prog="quillvec", description="Document embeddings on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        for name, param_type, default in _get_parameters(job):
            if is_dataclass(param_type):
                for field, field_type, field_default in _get_parameters(param_type):
                    _add_argument(
                        subparser,
                        _option_prefix(name) + field,
                        field_type,
                        getattr(default, field, field_default),
                    )
            else:
                _add_argument(subparser, name, param_type, default)
    return parser


def parse_command_line(
    argv: Sequence[str] | None = None,
) -> tuple[Callable, dict[str, object]]:
    """Parse the command line and return the selected job function and its keyword arguments."""
    parsed_args = vars(build_parser().parse_args(argv))

    def resolve_argument(name: str, kind: type) -> object:
        if not is_dataclass(kind):
            return parsed_args[name]
        return kind(
            **{
                field: parsed_args[_option_prefix(name) + field]
                for field, _, _ in _get_parameters(kind)
            }
        )

    job = JOBS[parsed_args["job"]]
    return job, {
        name: resolve_argument(name, param_type)
        for name, param_type, _ in _get_parameters(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its report, if it returns one."""
    job, job_kwargs = parse_command_line(argv)
    report = job(build_session(f"quillvec {job.__name__}"), **job_kwargs)
    if report is not None:
        report.show(truncate=40)
