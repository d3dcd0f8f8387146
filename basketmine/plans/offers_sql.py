"""DuckDB SQL equivalents of ``plans.offers``."""

from basketmine.plans.common_sql import (
    CART_ITEMS,
    MATCHED,
    PAIRS,
    RECEIPT_BASKETS,
    SPLITS,
    frequent_itemsets_cte,
)

RULE_RECOMMENDATIONS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS},
scored AS (
    SELECT cart_id, rhs[1] AS sku, max(freq / a) AS score
    FROM (SELECT cart_id, skus, unnest(skus) AS sku FROM carts) c JOIN split ON lhs[-1] = c.sku
    WHERE len(rhs) = 1 AND freq >= 0.3 * a AND freq * n >= 2 * a * b
        AND list_has_all(skus, lhs) AND NOT list_has_any(skus, rhs)
    GROUP BY cart_id, rhs)
SELECT cart_id, (row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, sku))::INT AS offer_rank,
    sku, score
FROM scored QUALIFY offer_rank <= 3"""

RECOMMENDATION_HIT_RATE = f"""
WITH {CART_ITEMS},
basket AS (
    SELECT DISTINCT cart_id AS id, 0 AS grp FROM carts
    WHERE skus IS NOT NULL AND ordered_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'),
{PAIRS},
trial AS (
    SELECT DISTINCT cart_id AS id, list_filter(skus, lambda s: s IS NOT NULL)[-1] AS hidden
    FROM carts WHERE len(list_distinct(skus)) > 1 AND cart_id NOT IN (SELECT id FROM basket)),
visible AS (SELECT id, item FROM held JOIN trial USING (id) WHERE item <> hidden),
offer AS (
    SELECT id, item, row_number() OVER (PARTITION BY id ORDER BY score DESC, item) AS place
    FROM (
        SELECT id, b AS item, max(freq / freq_a) AS score
        FROM visible JOIN pair ON a = visible.item WHERE freq >= 3 GROUP BY id, b)
    ANTI JOIN visible USING (id, item)),
hit AS (SELECT place FROM offer JOIN trial USING (id) WHERE item = hidden)
SELECT *, n_hits / nullif(n_cases, 0) AS hit_rate
FROM (
    SELECT top_k, (SELECT count(*) FROM trial) AS n_cases,
        (SELECT count(DISTINCT id) FROM offer) AS n_covered,
        (SELECT count(*) FROM hit WHERE place <= top_k) AS n_hits
    FROM (SELECT unnest([1, 3, 10]) AS top_k))"""

RULE_EXCEPTIONS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS},
strong AS (
    SELECT lhs AS itemset, rhs[1] AS item, freq / a AS confidence FROM split
    WHERE len(rhs) = 1 AND freq >= 0.9 * a),
candidate AS (SELECT DISTINCT itemset FROM strong), {MATCHED}
SELECT id AS receipt_id, item AS missing_sku, count(*) AS n_rules, max(confidence) AS confidence
FROM matched JOIN strong USING (itemset) ANTI JOIN held USING (id, item) GROUP BY id, item"""

# Coupon eligibility only. The sequential allocation step cannot be expressed in a single query.
COUPON_CLAIMS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")}, {SPLITS},
shopper AS (
    SELECT shopper_id, list(DISTINCT item) AS owned FROM receipts JOIN held ON id = receipt_id
    WHERE shopper_id IS NOT NULL GROUP BY shopper_id)
SELECT shopper_id, rhs[1] AS sku, max(freq / a) AS score
FROM (SELECT *, unnest(owned) AS item FROM shopper) JOIN split ON lhs[-1] = item
WHERE len(rhs) = 1 AND freq >= 0.3 * a AND list_has_all(owned, lhs) AND NOT list_has_any(owned, rhs)
GROUP BY shopper_id, rhs"""
