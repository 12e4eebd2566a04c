"""End-to-end pipeline tests: each stage takes effect and clean documents are retained."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from trialworks.llm.tables import DOCUMENT_COLUMNS, DOCUMENTS
from trialworks.sources.tables import materialize

# Synthetic boilerplate line shared by every site.
FOOTER = "w0 w1 w2 subscribe w3"


def test_each_stage_processes_previous_stage_output(spark):
    clean = {100 + n: generate_text(100 + n, 240, n_kinds=3000) for n in range(120)}
    rows = [
        (n, f"{text}\n{FOOTER}", "it", f"site {n % 6}") for n, text in clean.items()
    ]
    reflowed = (500, clean[100].replace("\n", " "), "it", "site 1")
    garbled = (501, " ".join(f"zq{n}" for n in range(200)), "it", "site 1")
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, reflowed, garbled, *EDGE_CASE_ROWS[:-1]])
    )
    texts, doc_counts = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == DOCUMENT_COLUMNS
        output_rows = docs.collect()
        texts[name] = {row.doc_id: row.text for row in output_rows}
        doc_counts[name] = Counter(row.doc_id for row in output_rows)

    assert {*clean, 500} <= set(texts["quality_rules"])
    assert not {1, 2, 3, 501} & set(texts["quality_rules"])
    assert texts["line_dedup"][100].endswith(FOOTER)
    assert all(texts["line_dedup"][n] == clean[n] for n in range(101, 220))
    assert set(texts["line_dedup"]) - set(texts["simhash_near_dedup"]) <= {500}
    assert doc_counts["line_dedup"][7] == 3 and doc_counts["simhash_near_dedup"][7] == 2
    assert (
        set(clean) - set(doc_counts["source_mixing"])
        and max(doc_counts["source_mixing"].values()) > 1
    )

    _, pack = corpus_pipeline.STAGES[-1]
    first_pieces = pack(spark, docs, "unused").filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == doc_counts["source_mixing"]


def test_fully_filtered_corpus_produces_no_sequences(spark, output):
    make_documents(spark, EDGE_CASE_ROWS[:5]).write.parquet(DOCUMENTS.path_in(output))
    packed = corpus_pipeline.run(spark, output)
    assert packed.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        packed.columns
    )
