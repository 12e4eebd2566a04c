"""Format and write the short text report of a single training job from in-memory metrics."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trialworks.sources.folders import write_small_file

REPORT_FILE = "report.txt"

# Block heading -> metric name -> value.
ReportBlocks = dict[str, dict[str, object]]


def format_block(heading: str, metrics: dict[str, object]) -> list[str]:
    """Return the heading followed by one ``<name>: <value>`` line per metric."""
    metric_lines = [
        f"{name}: {'n/a' if value is None else value}"
        for name, value in metrics.items()
    ]
    return [heading, *metric_lines]


def print_blocks(blocks: ReportBlocks) -> None:
    print(
        "\n".join(line for block in blocks.items() for line in format_block(*block)),
        flush=True,
    )


def write_report(spark: SparkSession, output_dir: str, blocks: ReportBlocks) -> None:
    """Write the report file, with a blank line after each block."""
    lines = [line for block in blocks.items() for line in (*format_block(*block), "")]
    write_small_file(spark, f"{output_dir}/{REPORT_FILE}", "\n".join(lines) + "\n")
