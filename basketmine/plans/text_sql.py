"""DuckDB SQL equivalents of the exact queries in ``plans.text``."""

from basketmine.plans.common_sql import TOKENS, frequent_itemsets_cte, select_itemsets

TOKEN_OCCURRENCES = f"""
SELECT line_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM (SELECT line_id, {TOKENS} AS tokens FROM text_lines)"""

DOCUMENT_WORD_COUNT = f"""
SELECT token, count(*) AS freq, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, unnest({TOKENS}) AS token FROM (SELECT doc_id, text AS line_text FROM documents))
GROUP BY token"""

SORTED_VOCABULARY = f"""
SELECT token, count(*) AS freq, row_number() OVER (ORDER BY token) AS token_rank
FROM (SELECT unnest({TOKENS}) AS token FROM text_lines)
GROUP BY token"""

TOP_TOKENS_PER_FILE = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY freq DESC, token))::INT AS token_rank,
    token, freq, freq / sum(freq) OVER (PARTITION BY file_name) AS share
FROM (
    SELECT file_name, token, count(*) AS freq
    FROM (SELECT file_name, unnest({TOKENS}) AS token FROM text_lines) GROUP BY ALL)
QUALIFY token_rank <= 10"""

FREQUENT_TOKEN_SETS = f"""
WITH RECURSIVE
basket AS (SELECT line_id AS id, 0 AS grp FROM text_lines WHERE line_text IS NOT NULL),
held AS (SELECT DISTINCT line_id AS id, unnest({TOKENS}) AS item FROM text_lines),
{frequent_itemsets_cte("0.01 * n")}
{select_itemsets(" ")}"""
