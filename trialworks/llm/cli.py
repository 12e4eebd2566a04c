"""One command per corpus operator: from a Parquet table to a new one, which the next can read."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialworks.cli import positive, run_in_new_session
from trialworks.llm.boilerplate import BoilerplateRules, remove_boilerplate
from trialworks.llm.chat import WindowBudget, format_windows
from trialworks.llm.licences import scan_licences
from trialworks.llm.mixing import MixSettings, mix_sources, named_weights
from trialworks.llm.neighbours import SearchSettings, find_nearest_neighbours
from trialworks.llm.packing import (
    PackingSettings,
    pack_pieces,
    build_training_sequences,
)
from trialworks.llm.pii.examples import generate_synthetic_examples
from trialworks.llm.pii.redaction import fit_detector, redact
from trialworks.llm.pseudo_likelihood import (
    MaskedModelSettings,
    fit_masked_model,
    with_pseudo_likelihood,
)
from trialworks.llm.quality import QualityRules, filter_by_quality
from trialworks.llm.simhash import SimHashSettings, drop_near_duplicates
from trialworks.llm.tables import ensure_parallelism
from trialworks.llm.token_pieces import tokenize_into_pieces
from trialworks.sources.folders import require_path_absent
from trialworks.sources.tables import write_table

Step = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    run_in_new_session(**vars(build_parser().parse_args(argv)))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trialworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, step: Step, defaults: object = None, **arg_types: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        command.add_argument("table_path", help="the Parquet table to read")
        command.add_argument(
            "output", help="a new folder for the result as a Parquet table"
        )
        for setting, arg_type in arg_types.items():
            flag = f"--{setting.replace('_', '-')}"
            default = getattr(defaults, setting)
            command.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
        command.set_defaults(job=partial(_run_table_step, step))
        return command

    add_command(
        "score", _score, MaskedModelSettings, vocabulary_size=positive, epochs=positive
    )
    add_command(
        "filter-quality", _filter_quality, QualityRules, min_words=int, fence=float
    )
    dedup_lines = add_command(
        "dedup-lines",
        _dedup_lines,
        BoilerplateRules,
        min_sites=positive,
        site_column=str,
    )
    dedup_lines.add_argument(
        "--spare-first", action="store_true", help="leave each line in one document"
    )
    add_command(
        "dedup-documents",
        _dedup,
        SimHashSettings,
        shingle_words=positive,
        max_distance=int,
    )
    redaction = add_command("redact", _redact)
    redaction.add_argument(
        "--examples-path", help="a table of texts and their spans to learn from"
    )
    add_command("scan-licences", _scan_licences)
    mix = add_command(
        "mix", _mix, MixSettings, share=float, max_copies=positive, seed=int
    )
    mix.add_argument("weights", nargs="*", type=_parse_weight, metavar="source=weight")
    mix.add_argument(
        "--others", type=float, default=1.0, help="the weight of any other source"
    )
    pack = add_command("pack", _pack, PackingSettings, capacity=positive)
    pack.add_argument("tokenizer_path", help="a JSON file of the tokenizers library")
    add_command(
        "format-chats",
        _format_chats,
        WindowBudget,
        max_tokens=positive,
        history_tokens=int,
    )
    search = add_command(
        "search", _search, SearchSettings, k=positive, target_recall=float
    )
    search.add_argument(
        "queries_path", help="a table of the vectors to find neighbours for"
    )
    return parser


def _run_table_step(
    step: Step, spark: SparkSession, table_path: str, output: str, **options: object
) -> DataFrame:
    require_path_absent(spark, output)
    return write_table(
        step(ensure_parallelism(spark.read.parquet(table_path)), **options), output
    )


def _score(documents: DataFrame, **settings: int) -> DataFrame:
    """Add each document's pseudo-likelihood under a masked model of the corpus."""
    model = fit_masked_model(documents, MaskedModelSettings(**settings))
    return with_pseudo_likelihood(documents, model)


def _filter_quality(documents: DataFrame, **rules: float) -> DataFrame:
    """Drop documents that are short, repetitive or of unusual perplexity."""
    return filter_by_quality(documents, QualityRules(**rules))


def _dedup_lines(documents: DataFrame, **rules: object) -> DataFrame:
    """Remove the lines that many sites share."""
    return remove_boilerplate(documents, BoilerplateRules(**rules))


def _dedup(documents: DataFrame, **settings: int) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(documents, SimHashSettings(**settings))


def _redact(documents: DataFrame, examples_path: str | None) -> DataFrame:
    """Replace personal data by tags. The original texts are not written."""
    spark = documents.sparkSession
    examples = (
        spark.read.parquet(examples_path)
        if examples_path
        else generate_synthetic_examples(spark)
    )
    redacted = redact(documents, fit_detector(examples))
    return redacted.withColumn("text", redacted.redacted_text).drop("redacted_text")


def _scan_licences(documents: DataFrame) -> DataFrame:
    """Add the licences that each document states, and their strictest terms."""
    return scan_licences(documents)


def _mix(
    documents: DataFrame,
    weights: Sequence[tuple[str, float]],
    others: float,
    **settings: float,
) -> DataFrame:
    """Drop and repeat documents until the sources have their weights."""
    return mix_sources(
        documents, named_weights(dict(weights), others), MixSettings(**settings)
    )


def _pack(documents: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity)
    return build_training_sequences(pack_pieces(pieces, PackingSettings(capacity)))


def _format_chats(turns: DataFrame, **budget: int) -> DataFrame:
    """Format conversations as training windows with their loss spans."""
    return format_windows(turns, WindowBudget(**budget))


def _search(vectors: DataFrame, queries_path: str, **settings: float) -> DataFrame:
    """Find each query's vectors of largest inner product."""
    queries = vectors.sparkSession.read.parquet(queries_path)
    return find_nearest_neighbours(vectors, queries, SearchSettings(**settings))


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
