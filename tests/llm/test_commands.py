"""End-to-end tests for chained CLI commands, using synthetic data."""

import os

import pytest

from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal
from trialworks.cli import run_command
from trialworks.llm.cli import build_parser
from trialworks.llm.queries import TOKENIZER_FILE
from trialworks.llm.tables import CONVERSATIONS, EMBEDDINGS
from trialworks.sources.tables import create_local_dataframe


@pytest.fixture
def run(spark, tmp_path):
    def run_and_read(command, source, *args):
        paths = [str(tmp_path / name) for name in (source, command)]
        run_command(spark, **vars(build_parser().parse_args([command, *paths, *args])))
        return spark.read.parquet(paths[1])

    return run_and_read


def test_document_commands_run_end_to_end(spark, tmp_path, run):
    rows = [(n, f"{generate_text(n)}\nw1 w2 w0", "en", "abc"[n % 3]) for n in range(12)]
    notice = f"{generate_text(30)}\nMail kim@example.org now. Released under the MIT license."
    make_documents(spark, [*rows, (20, rows[0][1]), (30, notice)]).write.parquet(
        str(tmp_path / "raw")
    )
    assert run("filter-quality", "raw", "--min-words", "100").count() == 14
    cleaned_df = run("dedup-lines", "filter-quality", "--min-sites", "3")
    assert cleaned_df.filter("doc_id = 1").first().text == generate_text(1)
    assert run("dedup-documents", "dedup-lines").filter("doc_id = 20").isEmpty()
    run("redact", "dedup-documents")
    scanned_row = run("scan-licences", "redact").filter("doc_id = 30").first()
    assert "Mail [EMAIL] now" in scanned_row.text and "kim@" not in str(scanned_row)
    assert scanned_row.licences == ["MIT"]
    assert (
        run("score", "scan-licences").filter("pseudo_log_likelihood < 0").count() == 13
    )
    mixed_df = run("mix", "score", "b=1", "--others", "0", "--max-copies", "2")
    assert_rows_equal(mixed_df.select("doc_id"), [(1,), (4,), (7,), (10,)] * 2)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences = run("pack", "mix", tokenizer_path, "--capacity", "1000").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [
        1,
        1,
        4,
        4,
        7,
        7,
        10,
        10,
    ]
    assert max(row.length for row in sequences) <= 1000


def test_format_chats_applies_template_and_rejects_existing_output(
    spark, tmp_path, run
):
    turns_df = create_local_dataframe(
        spark, [(1, 0, "assistant", "hello")], CONVERSATIONS.columns
    )
    turns_df.write.parquet(str(tmp_path / "turns"))
    assert (
        run("format-chats", "turns").first().text == "<turn>assistant\nhello</turn>\n"
    )
    with pytest.raises(FileExistsError):
        run("format-chats", "turns")


def test_search_finds_neighbours_within_same_table(spark, tmp_path, run):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 1.0])]
    path = str(tmp_path / "vectors")
    create_local_dataframe(spark, rows, EMBEDDINGS.columns).write.parquet(path)
    neighbours_df = run("search", "vectors", path, "--k", "1")
    assert_rows_equal(
        neighbours_df.select("query_id", "vec_id"), [(1, 2), (2, 1), (3, 2)]
    )


def test_mix_rejects_weight_without_source():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["mix", "documents", "mixed", "3"])
