"""DuckDB reference queries for the plans in ``plans.itemsets`` that have exact results."""

from basketmine.plans.common_sql import (
    CART_BASKETS,
    LINEAGE,
    MATCHED,
    RECEIPT_BASKETS,
    SINGLES,
    frequent_itemsets_cte,
    order_baskets_cte,
    select_itemsets,
)

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.002 * n")}
{select_itemsets()}"""

BRAND_ITEMSETS = f"""
WITH RECURSIVE {order_baskets_cte("p_brand")}, {frequent_itemsets_cte("0.002 * n")}
{select_itemsets()}"""

CART_ITEMSETS = f"""
WITH RECURSIVE {CART_BASKETS}, {frequent_itemsets_cte("0.01 * n")}
{select_itemsets()}"""

NEGATIVE_BORDER = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")},
candidate AS (
    SELECT DISTINCT [item] AS itemset FROM held
    UNION ALL
    SELECT list_sort(f.itemset || one.itemset) AS longer
    FROM frequent f JOIN frequent one ON len(one.itemset) = 1 AND NOT list_has_any(f.itemset, one.itemset)
    GROUP BY longer HAVING count(*) = len(longer)),
{MATCHED}
SELECT array_to_string(c.itemset, ',') AS itemset, len(c.itemset)::INT AS n_items, count(id) AS freq,
    (SELECT ceil(0.005 * n)::BIGINT FROM size) - count(id) AS shortfall
FROM candidate c ANTI JOIN frequent USING (itemset) LEFT JOIN matched USING (itemset)
GROUP BY c.itemset"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.002 * n")}
SELECT array_to_string(f.itemset, ',') AS itemset, len(f.itemset)::INT AS n_items, f.freq,
    count(s.freq) = 0 AS is_maximal
FROM frequent f LEFT JOIN frequent s ON len(s.itemset) > len(f.itemset) AND list_has_all(s.itemset, f.itemset)
GROUP BY f.itemset, f.freq HAVING coalesce(max(s.freq), 0) < f.freq"""

# An itemset less frequent than the 1,000th most frequent pair cannot be in the top 1,000.
TOP_ITEMSETS = f"""
WITH RECURSIVE {RECEIPT_BASKETS},
last_pair AS (
    SELECT count(*) AS freq FROM held l JOIN held r USING (id) WHERE l.item < r.item
    GROUP BY l.item, r.item ORDER BY freq DESC LIMIT 1 OFFSET 999),
{frequent_itemsets_cte("coalesce((SELECT freq FROM last_pair), 1)")}
SELECT itemset, (row_number() OVER (ORDER BY freq DESC, n_items, itemset))::INT AS set_rank, n_items, freq
FROM ({select_itemsets()}) WHERE n_items > 1 QUALIFY set_rank <= 1000"""

# Pruning bound: an itemset's revenue cannot exceed the total of the receipts containing any given subset of it.
HIGH_REVENUE_ITEMSETS = """
WITH RECURSIVE
sale AS (
    SELECT receipt_id AS id, sku AS item, sum(amount_cents) AS amount,
        sum(sum(amount_cents)) OVER (PARTITION BY receipt_id) AS receipt_total
    FROM (SELECT DISTINCT * FROM receipt_lines) WHERE sku IS NOT NULL AND amount_cents > 0
    GROUP BY receipt_id, sku),
whole AS (SELECT sum(amount) AS total FROM sale),
promising AS (
    SELECT * FROM sale
    QUALIFY 200 * sum(receipt_total) OVER (PARTITION BY item) >= (SELECT total FROM whole)),
bundle(id, itemset, earned) AS (
    SELECT id, [item], amount FROM promising
    UNION ALL
    SELECT id, list_append(itemset, item), earned + amount
    FROM bundle JOIN promising USING (id) WHERE len(itemset) < 3 AND item > itemset[-1]
    QUALIFY 200 * sum(receipt_total) OVER (PARTITION BY itemset, item) >= (SELECT total FROM whole))
SELECT array_to_string(b.itemset, ',') AS itemset, count(*) AS freq, sum(earned)::BIGINT AS revenue_cents,
    sum(earned) / (SELECT total FROM whole) AS revenue_share
FROM bundle b GROUP BY b.itemset HAVING 200 * sum(earned) >= (SELECT total FROM whole)"""

ITEMSET_BASKET_VALUE = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.005 * n")},
candidate AS (SELECT itemset FROM frequent), {MATCHED},
bill AS (
    SELECT receipt_id AS id, coalesce(sum(amount_cents), 0) AS total
    FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY receipt_id)
SELECT array_to_string(m.itemset, ',') AS itemset, count(*) AS freq, avg(total) AS mean_cents,
    avg(total) / nullif((SELECT avg(total) FROM bill), 0) AS value_index
FROM matched m JOIN bill USING (id) GROUP BY m.itemset"""

TIGHT_ITEMSETS = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {SINGLES},
tight(itemset, ids, commonest) AS (
    SELECT [item], list(id), count(*) FROM held GROUP BY item HAVING count(*) >= 5
    UNION ALL
    SELECT list_append(itemset, item), list(id), greatest(commonest, freq)
    FROM (SELECT itemset, commonest, unnest(ids) AS id FROM tight) JOIN held USING (id) JOIN single USING (item)
    WHERE item > itemset[-1]
    GROUP BY itemset, item, commonest, freq HAVING count(*) >= greatest(5, 0.5 * commonest, 0.5 * freq))
SELECT array_to_string(t.itemset, ',') AS itemset, len(t.itemset)::INT AS n_items, len(ids) AS freq,
    len(ids) / commonest AS all_confidence
FROM tight t WHERE len(t.itemset) > 1"""

CROSS_LEVEL_ITEMSETS = f"""
WITH RECURSIVE {LINEAGE},
ancestry AS (
    SELECT 's:' || sku AS item, 'c:' || ancestor AS above FROM products JOIN lineage USING (category_id)
    UNION ALL
    SELECT 'c:' || category_id, 'c:' || ancestor FROM lineage WHERE ancestor <> category_id),
basket AS (SELECT DISTINCT receipt_id AS id, 0 AS grp FROM receipt_lines),
sold AS (SELECT receipt_id AS id, 's:' || sku AS item FROM receipt_lines WHERE sku IS NOT NULL),
held AS (SELECT * FROM sold UNION SELECT id, above FROM sold JOIN ancestry USING (item)),
{frequent_itemsets_cte("0.02 * n", max_len=3)},
nested AS (
    SELECT itemset FROM (SELECT itemset, unnest(itemset) AS item FROM frequent) JOIN ancestry USING (item)
    WHERE list_contains(itemset, above))
{select_itemsets()} ANTI JOIN nested USING (itemset)"""

SHOPPER_ITEMSETS = f"""
WITH RECURSIVE
basket AS (
    SELECT shopper_id AS id, 0 AS grp
    FROM (SELECT shopper_id FROM receipts UNION SELECT shopper_id FROM carts) WHERE shopper_id IS NOT NULL),
held AS (
    SELECT shopper_id AS id, sku AS item FROM receipts JOIN receipt_lines USING (receipt_id)
    WHERE sku IS NOT NULL
    UNION
    SELECT shopper_id, unnest(list_distinct(skus)) FROM carts),
{frequent_itemsets_cte("0.05 * n", max_len=3)}
{select_itemsets()} WHERE len(f.itemset) > 1"""

GREEDY_COVER = f"""
WITH RECURSIVE {CART_BASKETS},
pick(picked, new_baskets, reached) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL
    (SELECT list_append(picked, item), count(*), reached + count(*)
    FROM (
        SELECT picked, reached, unnest(items) AS item
        FROM pick JOIN (SELECT list(item) AS items FROM held GROUP BY id)
            ON len(picked) < 20 AND NOT list_has_any(items, picked))
    GROUP BY picked, reached, item ORDER BY count(*) DESC, item LIMIT 1))
SELECT len(picked)::INT AS pick_no, picked[-1] AS sku, new_baskets,
    reached / (SELECT count(*) FROM basket) AS reached_share
FROM pick WHERE new_baskets > 0"""
