"""DuckDB SQL equivalents of the exact queries in ``plans.pairs``."""

from basketmine.plans.common_sql import (
    CART_BASKETS,
    PAIRS,
    RECEIPT_BASKETS,
    RECEIPT_ITEMS,
)

FREQUENT_PAIRS = f"""
WITH {RECEIPT_BASKETS}, {PAIRS}
SELECT a AS sku_a, b AS sku_b, freq, freq / n AS support
FROM pair WHERE a < b AND freq >= greatest(2, 0.0001 * n)"""

FREQUENT_CART_PAIRS = f"""
WITH {CART_BASKETS}, {PAIRS}
SELECT a AS sku_a, b AS sku_b, freq, freq / n AS support
FROM pair WHERE a < b AND freq >= greatest(2, 0.0002 * n)"""

ORDER_PART_PAIRS = """
SELECT l.l_partkey AS part_a, r.l_partkey AS part_b, count(DISTINCT l_orderkey) AS freq
FROM lineitem l JOIN lineitem r USING (l_orderkey)
WHERE l.l_partkey < r.l_partkey GROUP BY ALL HAVING freq >= 2"""

SUBSTITUTE_PAIRS = f"""
WITH {RECEIPT_BASKETS}, {PAIRS},
popular AS (SELECT item, freq, n, category_id FROM single JOIN products ON sku = item WHERE freq >= 0.01 * n)
SELECT x.item AS sku_a, y.item AS sku_b, category_id, coalesce(p.freq, 0) AS freq,
    x.freq * y.freq / x.n AS expected, coalesce(p.freq, 0) / expected AS lift
FROM popular x JOIN popular y USING (category_id) LEFT JOIN pair p ON a = x.item AND b = y.item
WHERE x.item < y.item AND 2 * coalesce(p.freq, 0) * x.n <= x.freq * y.freq"""

SIZE_ADJUSTED_PAIRS = f"""
WITH {RECEIPT_ITEMS},
basket AS (
    SELECT receipt_id AS id, floor(log2(count(DISTINCT sku) + 0.5)) AS grp
    FROM receipt_lines GROUP BY receipt_id),
{PAIRS},
overall AS (SELECT item, sum(freq) AS freq, (SELECT count(*) FROM basket) AS total FROM single GROUP BY item),
common AS MATERIALIZED (
    SELECT a, b, sum(freq)::BIGINT AS freq FROM pair WHERE a < b
    GROUP BY a, b HAVING sum(freq) >= 0.001 * (SELECT count(*) FROM basket))
SELECT a AS sku_a, b AS sku_b, c.freq, c.freq * l.total / (l.freq * r.freq) AS lift,
    c.freq / sum(x.freq * y.freq / x.n) AS adjusted_lift
FROM common c
JOIN overall l ON l.item = a JOIN overall r ON r.item = b
LEFT JOIN single x ON x.item = a LEFT JOIN single y ON y.item = b AND y.grp = x.grp
GROUP BY a, b, c.freq, l.total, l.freq, r.freq"""

TOP_PARTNERS = f"""
WITH {RECEIPT_BASKETS}, {PAIRS}
SELECT a AS sku, (row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, freq DESC, b))::INT AS partner_rank,
    b AS partner, freq, jaccard
FROM (SELECT *, freq / (freq_a + freq_b - freq) AS jaccard FROM pair WHERE freq >= 3)
QUALIFY partner_rank <= 5"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {PAIRS},
link AS (SELECT a, b FROM pair WHERE freq >= greatest(3, 0.05 * (freq_a + freq_b - freq))),
reach(a, origin) AS (SELECT a, a FROM link UNION SELECT b, origin FROM reach JOIN link USING (a))
SELECT a AS sku, family, count(*) OVER (PARTITION BY family) AS family_size, n_links
FROM (SELECT a, min(origin) AS family FROM reach GROUP BY a)
JOIN (SELECT a, count(*) AS n_links FROM link GROUP BY a) USING (a)"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE {RECEIPT_BASKETS}, {PAIRS},
link AS (SELECT a, b, freq FROM pair WHERE freq >= 3),
node AS (SELECT a, sum(freq)::BIGINT AS total_weight, count(*) OVER () AS v FROM link GROUP BY a),
walk(step, a, score) AS (
    SELECT 0, a, 1 / v FROM node
    UNION ALL
    SELECT step + 1, b, 0.15 / v + 0.85 * sum(score * freq / total_weight)
    FROM walk JOIN link USING (a) JOIN node USING (a) WHERE step < 20 GROUP BY step, b, v)
SELECT a AS sku, total_weight, score FROM walk JOIN node USING (a) WHERE step = 20"""
