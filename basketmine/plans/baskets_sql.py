"""DuckDB reference queries for ``plans.baskets``."""

from basketmine.plans.common_sql import CART_BASKETS, SINGLES

QUANTITY_BY_SKU = """
SELECT sku, count(*) AS n_lines, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT DISTINCT * FROM receipt_lines) WHERE sku IS NOT NULL GROUP BY sku"""

DELIMITED_BASKETS = """
SELECT export_id, coalesce(array_to_string(items, '|'), '') AS itemset, len(items)::INT AS n_items
FROM (
    SELECT export_id,
        list_sort(list_distinct([nullif(trim(f, ' '), '') FOR f IN string_split(line_text, '|')])) AS items
    FROM basket_exports WHERE line_text IS NOT NULL)"""

RECEIPT_ITEMSETS = """
SELECT receipt_id, coalesce(string_agg(DISTINCT sku, ',' ORDER BY sku), '') AS itemset,
    count(DISTINCT sku)::INT AS n_items
FROM receipt_lines GROUP BY receipt_id"""

ITEM_SUPPORT = f"""
WITH {CART_BASKETS}, {SINGLES}
SELECT item AS sku, freq, freq / n AS support FROM single WHERE freq >= 0.0007 * n"""

LINE_VERDICTS = """
SELECT verdict, count(*) AS n_rows, count(DISTINCT receipt_id) AS n_receipts
FROM (
    SELECT receipt_id, CASE
        WHEN row_number() OVER (PARTITION BY receipt_id, line_no) > 1 THEN 'repeat'
        WHEN sku IS NULL THEN 'null_sku'
        WHEN sku NOT IN (SELECT sku FROM products) THEN 'unknown_sku'
        WHEN receipt_id NOT IN (SELECT receipt_id FROM receipts) THEN 'no_header'
        ELSE 'ok' END AS verdict
    FROM receipt_lines)
GROUP BY verdict"""

BASKET_SIZE_PROFILE = """
SELECT n_items, count(*) AS n_baskets, count(*) * n_items * (n_items - 1) // 2 AS n_pairs,
    sum(count(*)) OVER (ORDER BY n_items) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT count(DISTINCT sku)::INT AS n_items FROM receipt_lines GROUP BY receipt_id)
GROUP BY n_items"""
