"""Tests for boilerplate line detection and removal."""

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal
from trialworks.llm import queries, queries_sql
from trialworks.llm.boilerplate import (
    BoilerplateRules,
    find_boilerplate_lines,
    hash_lines,
    remove_boilerplate,
)

# Synthetic pages. The cookie notice is on three sites; "motto" is more frequent but on only two.
PAGES = [
    (1, "We use cookies\nfirst\n\nmotto", "en", "a"),
    (2, "second\n  We use cookies\r\n\nWe use cookies", "en", "b"),
    (3, "We use cookies", "en", None),
    (4, "motto\nmotto\n\nwe use cookies\n", "en", None),
    (5, "motto\nmotto", "en", None),
]


def test_removes_lines_by_site_count_not_frequency(spark):
    cleaned_df = remove_boilerplate(
        make_documents(spark, PAGES), BoilerplateRules(min_sites=3)
    )
    texts = {1: "first\n\nmotto", 2: "second\n", 3: "", 4: PAGES[3][1], 5: PAGES[4][1]}
    removed_counts = {1: 1, 2: 2, 3: 1, 4: 0, 5: 0}
    expected = [
        (doc_id, text, len(text), removed_counts[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(cleaned_df.drop("lang", "source"), expected)


def test_spare_first_keeps_line_in_first_document(spark):
    rules = BoilerplateRules(min_sites=3, spare_first=True)
    cleaned_df = remove_boilerplate(make_documents(spark, PAGES[::-1]), rules)
    assert_rows_equal(
        cleaned_df.filter("text LIKE '%We use%'").select("doc_id"), [(1,)]
    )


def test_detection_is_exact_with_low_precision_sketches(spark):
    # Line n appears on exactly n sites.
    lines = [f"line {n}" for n in range(1, 301)]
    pages = [
        (site, "\n".join(lines[site:]), "en", f"site {site}") for site in range(300)
    ]
    rules = BoilerplateRules(min_sites=100, sketch_bits=6)
    detected = find_boilerplate_lines(
        hash_lines(make_documents(spark, pages), "source"), rules
    ).collect()
    exact_counts = sorted(row.n_sites for row in detected if row.is_exact)
    assert (
        len(detected) == 201
        and exact_counts[:20] == list(range(100, 120))
        and len(exact_counts) < 150
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    edge_case_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    cleaned_df = remove_boilerplate(edge_case_df)
    assert cleaned_df.columns == [*edge_case_df.columns, "n_lines_removed"]
    assert_rows_equal(cleaned_df, [(*row, 0) for row in edge_case_df.collect()])


def test_cleans_rows_with_duplicate_ids_independently(spark):
    rows = [
        (None, "ad\nx", "en", "a"),
        (None, "ad\nx", "en", "a"),
        (None, "y\nad", "en", "b"),
    ]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), BoilerplateRules(min_sites=2)
    )
    assert_rows_equal(cleaned_df.select("text"), [("x",), ("x",), ("y",)])


def test_query_matches_reference_sql(spark, tables):
    cleaned_df = queries.boilerplate_free_documents(spark, tables)
    assert_matches_sql(cleaned_df, queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, tables)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()
