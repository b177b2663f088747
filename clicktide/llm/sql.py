"""Shared SQL fragments for the brute-force DuckDB reference implementations of the text queries.

They compare words and lines directly instead of by hash, and expect one row per ``doc_id``.
"""

from clicktide.llm.expressions import WORD_PATTERN

TEXTS_CTE = f"""texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words
    FROM documents)"""

LINES_CTE = f"""lines AS (
    SELECT *, regexp_extract_all(lower(line), '{WORD_PATTERN}') AS normal
    FROM (SELECT doc_id, source, sha256(body) AS content, unnest(split(body, chr(10))) AS line,
                 generate_subscripts(split(body, chr(10)), 1) AS line_no
          FROM texts))"""


def windows(width: int) -> str:
    """Build a subquery of the sliding windows of ``width`` words in ``texts``.

    Each row has the window's ``phrase`` and word positions (``places``). A shorter text yields one
    partial window, with ``whole`` set to false.
    """
    return f"""(
    SELECT doc_id, string_agg(word, ' ') OVER ahead AS phrase, range(i, i + {width}) AS places,
           count(*) OVER ahead = {width} AS whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i
                     ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY whole OR i = 1)"""
