"""DuckDB SQL equivalents of the queries in ``plans.upkeep``, each as a full recomputation."""

from basketmine.plans.common_sql import (
    AMENDED_CARTS,
    CART_ITEMS,
    MATCHED,
    PAIRS,
    TOKENS,
    frequent_itemsets_cte,
)

WORD_COUNT_WITH_MONTH_RANGE = f"""
SELECT token, count(*) AS freq, min(landed) AS first_month, max(landed) AS last_month
FROM (
    SELECT unnest({TOKENS}) AS token, date_trunc('month', timezone('UTC', landed_at))::DATE AS landed
    FROM text_lines)
GROUP BY token"""

ITEMSET_CHANGES = f"""
WITH RECURSIVE {CART_ITEMS},
basket AS (
    SELECT DISTINCT cart_id AS id,
        unnest(if(sent_at < TIMESTAMPTZ '2024-06-01 00:00:00+00', ['old', 'all'], ['all'])) AS grp
    FROM carts WHERE skus IS NOT NULL),
{frequent_itemsets_cte("0.01 * n")},
candidate AS (
    SELECT itemset,
        CASE WHEN count(*) = 2 THEN 'kept' WHEN min(grp) = 'all' THEN 'gained' ELSE 'lost' END AS status
    FROM frequent GROUP BY itemset),
{MATCHED}
SELECT array_to_string(itemset, ',') AS itemset, count(*) FILTER (grp = 'old') AS old_freq,
    count(*) FILTER (grp = 'all') AS freq, status
FROM candidate JOIN matched USING (itemset) JOIN basket USING (id) GROUP BY ALL"""

FINAL_CARTS = f"""
WITH {AMENDED_CARTS}
SELECT cart_id, coalesce(array_to_string(items, ','), '') AS itemset, len(items)::INT AS n_items, change_id
FROM amended"""

RULE_CHANGES = f"""
WITH {AMENDED_CARTS},
basket AS (
    SELECT DISTINCT 'old' || cart_id AS id, 'old' AS grp, skus AS items FROM carts WHERE skus IS NOT NULL
    UNION ALL
    SELECT 'new' || cart_id, 'new', items FROM amended),
held AS (SELECT id, unnest(list_distinct(items)) AS item FROM basket),
{PAIRS}
SELECT a AS antecedent, b AS consequent,
    max(freq) FILTER (grp = 'old') AS old_freq, max(freq) FILTER (grp = 'new') AS new_freq,
    max(freq / freq_a) FILTER (grp = 'old') AS old_confidence,
    max(freq / freq_a) FILTER (grp = 'new') AS new_confidence,
    CASE
        WHEN old_freq IS NULL THEN 'insert'
        WHEN new_freq IS NULL THEN 'delete'
        WHEN old_freq = new_freq AND old_confidence = new_confidence THEN 'same'
        ELSE 'update' END AS outcome
FROM pair WHERE freq >= greatest(0.002 * n, 0.5 * freq_a) GROUP BY a, b"""
