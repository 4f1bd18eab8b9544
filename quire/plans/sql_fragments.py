"""Common table expressions for the DuckDB statements that state what jobs return.

The plan modules compose these into one statement per job. They are used by
the tests as an independent statement of each result, run over the same
Parquet tables registered as views under their table names.
"""

from __future__ import annotations

WORD_RE = r"[\p{L}\p{M}\p{N}_]+(?:[''’][\p{L}\p{M}\p{N}_]+)*"
STRICT_RE = r"^chapter [\dixvlc]"
LOOSE_RE = r"^chapter "

CATALOG = r"""catalog AS (
  SELECT work_id, regexp_replace(any_value(title), '^\s+|\s+$', '', 'g') AS title, any_value(lang) AS lang
  FROM works GROUP BY work_id
)"""

CLEAN = r"""latest AS (
  SELECT DISTINCT ON (line_id) line_id, work_id, text, loaded_at
  FROM book_lines ORDER BY line_id, loaded_at DESC
),
clean AS (
  SELECT * FROM latest WHERE work_id IN (SELECT work_id FROM works)
)"""

STOPS = r"""stops AS (
  SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_lists
)"""


def segments(pattern: str = STRICT_RE, name: str = "seg") -> str:
    """Clean lines with linenumber and chapter under a heading pattern."""
    return rf"""{name} AS (
  SELECT line_id, work_id, text,
    row_number() OVER (PARTITION BY work_id ORDER BY line_id) AS linenumber,
    sum(CASE WHEN coalesce(regexp_matches(text, '{pattern}', 'i'), false) THEN 1 ELSE 0 END)
      OVER (PARTITION BY work_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chapter
  FROM clean
)"""


def tokens(source: str = "seg", name: str = "tok") -> str:
    """One row per word token of the segmented lines."""
    return rf"""{name}_arr AS (
  SELECT work_id, line_id, linenumber, chapter,
    regexp_extract_all(lower(text), '{WORD_RE}') AS w
  FROM {source} WHERE text IS NOT NULL
),
{name} AS (
  SELECT work_id, line_id, linenumber, chapter,
    unnest(range(1, len(w) + 1)) AS pos, unnest(w) AS word
  FROM {name}_arr WHERE len(w) > 0
)"""


KEPT = r"""kept AS (
  SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stops)
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


BASE_TOKENS = with_ctes(CATALOG, CLEAN, segments(), tokens())
BASE_KEPT = with_ctes(CATALOG, CLEAN, STOPS, segments(), tokens(), KEPT)
