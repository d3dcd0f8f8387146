"""DuckDB SQL equivalents of ``plans.rules``."""

from basketmine.plans.common_sql import (
    CART_BASKETS,
    CART_ITEMS,
    LINEAGE,
    MATCHED,
    PAIRS,
    RECEIPT_BASKETS,
    RECEIPT_ITEMS,
    SPLITS,
    frequent_itemsets_cte,
    header_baskets_cte,
    order_baskets_cte,
    select_rules,
)

RECEIPT_RULES = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS}
{select_rules(0.6)}"""

ORDER_TYPE_RULES = f"""
WITH RECURSIVE {order_baskets_cte("p_type")}, {frequent_itemsets_cte("0.05 * n")}, {SPLITS}
{select_rules(0.2)}"""

CART_RULES = f"""
WITH RECURSIVE {CART_BASKETS}, {frequent_itemsets_cte("0.01 * n")}, {SPLITS}
{select_rules(0.3)}"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.002 * n")}, {SPLITS},
grid AS (
    SELECT support_bp, unnest([30, 60, 90]) AS confidence_pct
    FROM (SELECT unnest([20, 50, 100, 200]) AS support_bp))
SELECT support_bp, confidence_pct,
    (SELECT count(*) FROM frequent WHERE 10000 * freq >= support_bp * n) AS n_itemsets,
    (SELECT coalesce(max(len(itemset)), 0)::INT FROM frequent WHERE 10000 * freq >= support_bp * n)
        AS longest,
    (SELECT count(*) FROM split
        WHERE 10000 * freq >= support_bp * n AND 100 * freq >= confidence_pct * a) AS n_rules
FROM grid"""

DEPARTMENT_RULES = f"""
WITH RECURSIVE {LINEAGE},
basket AS (SELECT DISTINCT receipt_id AS id, 0 AS grp FROM receipt_lines),
held AS (
    SELECT DISTINCT receipt_id AS id, ancestor AS item
    FROM receipt_lines JOIN products USING (sku) JOIN lineage USING (category_id)
    WHERE next_id IS NULL),
{frequent_itemsets_cte("0.01 * n")}, {SPLITS}
{select_rules(0.5)}"""

QUANTITY_RULES = f"""
WITH
basket AS (SELECT DISTINCT receipt_id AS id, 0 AS grp FROM receipt_lines),
held AS (
    SELECT receipt_id AS id, [sku, if(sum(quantity) >= 3, '3+', sum(quantity)::VARCHAR)] AS item
    FROM (SELECT DISTINCT * FROM receipt_lines) WHERE sku IS NOT NULL
    GROUP BY receipt_id, sku HAVING sum(quantity) > 0),
{PAIRS}
SELECT a[1] AS antecedent_sku, a[2] AS antecedent_band, b[1] AS consequent_sku,
    b[2] AS consequent_band, freq, freq / freq_a AS confidence, freq * n / (freq_a * freq_b) AS lift
FROM pair WHERE freq >= 0.002 * n AND freq >= 0.4 * freq_a"""

TARGET_PRODUCT_RULES = f"""
WITH RECURSIVE {RECEIPT_ITEMS},
basket AS (SELECT id, item AS grp FROM held JOIN products ON sku = item WHERE price_cents >= 1000),
{frequent_itemsets_cte("greatest(5, 0.1 * n)", max_len=2)},
candidate AS (SELECT DISTINCT itemset FROM frequent), {MATCHED},
reach AS (
    SELECT itemset, count(*) AS a, (SELECT count(DISTINCT receipt_id) FROM receipt_lines) AS total
    FROM matched GROUP BY itemset)
SELECT grp AS target_sku, array_to_string(itemset, ',') AS antecedent, freq, freq / a AS confidence,
    freq * total / (a * n) AS lift
FROM frequent JOIN reach USING (itemset)
WHERE NOT list_contains(itemset, grp) AND freq * total >= 2 * a * n"""

RULE_INTEREST_MEASURES = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS}
SELECT array_to_string(lhs, ',') AS antecedent, rhs[1] AS consequent, freq, freq / a AS confidence,
    freq * n / (a * b) AS lift, (freq * n - a * b) / (n * n) AS leverage,
    a * (n - b) / nullif(n * (a - freq), 0) AS conviction, freq / (a + b - freq) AS jaccard,
    (freq / a + freq / b) / 2 AS kulczynski
FROM split WHERE len(rhs) = 1 AND freq >= 0.6 * a"""

NON_REDUNDANT_RULES = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.002 * n")}, {SPLITS},
simpler AS (SELECT lhs, rhs, freq, a FROM split UNION ALL SELECT [], itemset, freq, n FROM frequent)
SELECT array_to_string(r.lhs, ',') AS antecedent, rhs[1] AS consequent, r.freq,
    r.freq / r.a AS confidence, r.freq / r.a - max(s.freq / s.a) AS improvement
FROM split r JOIN simpler s USING (rhs)
WHERE len(rhs) = 1 AND r.freq >= 0.5 * r.a AND len(s.lhs) < len(r.lhs) AND list_has_all(r.lhs, s.lhs)
GROUP BY r.lhs, rhs, r.freq, r.a HAVING bool_and(20 * (r.freq * s.a - s.freq * r.a) >= r.a * s.a)"""

RULES_PER_STORE = f"""
WITH {header_baskets_cte("store_id")}, {PAIRS}
SELECT grp AS store_id, a AS antecedent, b AS consequent, freq, freq / n AS support,
    freq / freq_a AS confidence, freq * n / (freq_a * freq_b) AS lift,
    chain_freq / chain_matches AS chain_confidence
FROM pair
JOIN (SELECT a, b, sum(freq) AS chain_freq FROM pair GROUP BY ALL) USING (a, b)
JOIN (SELECT item AS a, sum(freq) AS chain_matches FROM single GROUP BY ALL) USING (a)
WHERE freq >= greatest(3, 0.01 * n, 0.5 * freq_a)"""

TRIP_KIND_RULES = f"""
WITH RECURSIVE {CART_ITEMS},
basket AS (
    SELECT DISTINCT cart_id AS id, trip_kind AS grp FROM carts
    WHERE skus IS NOT NULL AND trip_kind IS NOT NULL),
{frequent_itemsets_cte("greatest(3, 0.02 * n)")},
candidate AS (SELECT DISTINCT itemset FROM frequent), {MATCHED}
SELECT array_to_string(itemset, ',') AS antecedent, grp AS trip_kind, freq, freq / a AS confidence,
    freq * (SELECT count(*) FROM basket) / (a * n) AS lift
FROM frequent
JOIN (SELECT itemset, count(*) AS a FROM matched JOIN basket USING (id) GROUP BY ALL) USING (itemset)
WHERE freq >= 0.6 * a"""

DISCOUNT_RULES = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS},
priced AS (
    SELECT receipt_id AS id, list(sku) AS items,
        list(sku) FILTER (quantity > 0 AND amount_cents < quantity::BIGINT * price_cents) AS discounted
    FROM receipt_lines LEFT JOIN products USING (sku) GROUP BY ALL),
fired AS (
    SELECT lhs, rhs, freq, a, coalesce(list_has_any(discounted, lhs), false) AS on_offer,
        list_has_all(items, rhs)::INT AS hit
    FROM split JOIN held ON item = lhs[-1] JOIN priced USING (id)
    WHERE len(rhs) = 1 AND freq >= 0.6 * a AND list_has_all(items, lhs))
SELECT array_to_string(lhs, ',') AS antecedent, rhs[1] AS consequent, freq, freq / a AS confidence,
    count(*) FILTER (on_offer) AS offer_baskets, count(*) FILTER (NOT on_offer) AS plain_baskets,
    avg(hit) FILTER (on_offer) AS offer_confidence, avg(hit) FILTER (NOT on_offer) AS plain_confidence,
    coalesce(sum(hit) FILTER (NOT on_offer) >= 0.6 * plain_baskets, false) AS holds_plain
FROM fired GROUP BY lhs, rhs, freq, a"""
