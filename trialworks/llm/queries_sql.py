"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY doc_id, text, lang, source) AS row_no
                  FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row_no, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM numbered)),
widespread AS (
    SELECT bare, true AS goes FROM (SELECT DISTINCT bare, source FROM lines WHERE bare != '')
    GROUP BY bare HAVING count(*) >= 5),
cleaned AS (
    SELECT row_no, count(goes) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (bare) GROUP BY row_no)
SELECT doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars,
       coalesce(n_lines_removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (row_no)
"""
