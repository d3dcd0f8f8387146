"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They use brute-force search and share no logic with the Spark code. The inputs are ``basket(id, grp)``,
where ``grp`` is the grouping key for mining, and ``held(id, item)``, which lists each basket's items.
"""

TOKENS = r"regexp_extract_all(line_text, '[^ \t\n\r\f]+')"

RECEIPT_ITEMS = """
held AS (SELECT DISTINCT receipt_id AS id, sku AS item FROM receipt_lines WHERE sku IS NOT NULL)"""

RECEIPT_BASKETS = f"""{RECEIPT_ITEMS},
basket AS (SELECT DISTINCT receipt_id AS id, 0 AS grp FROM receipt_lines)"""

CART_ITEMS = """
held AS (SELECT DISTINCT cart_id AS id, unnest(list_distinct(skus)) AS item FROM carts)"""

CART_BASKETS = f"""{CART_ITEMS},
basket AS (SELECT DISTINCT cart_id AS id, 0 AS grp FROM carts WHERE skus IS NOT NULL)"""

AMENDED_CARTS = """
winner AS (
    SELECT * FROM cart_changes
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY changed_at DESC, change_id DESC) = 1),
amended AS (
    SELECT cart_id, list_sort(list_distinct(skus)) AS items, change_id
    FROM (
        SELECT cart_id, skus, change_id FROM winner WHERE NOT is_cancel
        UNION
        SELECT cart_id, skus, NULL FROM carts ANTI JOIN winner USING (cart_id))
    WHERE skus IS NOT NULL)"""

LINEAGE = """
lineage(category_id, ancestor, next_id) AS (
    SELECT category_id, category_id, parent_id FROM categories
    UNION
    SELECT l.category_id, c.category_id, c.parent_id
    FROM lineage l JOIN categories c ON c.category_id = l.next_id)"""

WATCHED = """
candidate AS (
    SELECT DISTINCT list_sort(list_distinct(skus)) AS itemset FROM watch_sets
    WHERE len(list_distinct(skus)) > 0)"""

MATCHED = """
matched AS (
    SELECT id, itemset
    FROM candidate
    JOIN held ON item = itemset[-1]
    JOIN (SELECT id, list(item) AS items FROM held GROUP BY id) USING (id)
    WHERE list_has_all(items, itemset))"""

SIZES = """
size AS (SELECT grp, count(*) AS n FROM basket GROUP BY grp)"""

SINGLES = f"""{SIZES},
single AS (
    SELECT grp, item, n, count(*) AS freq
    FROM basket JOIN held USING (id) JOIN size USING (grp) GROUP BY ALL)"""

# All co-occurring item pairs, as both (a, b) and (b, a).
PAIRS = f"""{SINGLES},
holding AS MATERIALIZED (SELECT * FROM basket JOIN held USING (id) JOIN single USING (grp, item)),
pair AS MATERIALIZED (
    SELECT grp, l.item AS a, r.item AS b, count(*) AS freq, l.freq AS freq_a, r.freq AS freq_b, l.n
    FROM holding l JOIN holding r USING (grp, id) WHERE l.item <> r.item GROUP BY ALL)"""

# All antecedent/consequent splits of each frequent itemset, regardless of confidence.
SPLITS = """
halved AS MATERIALIZED (
    SELECT z.grp, z.n, x.itemset AS lhs, z.freq, x.freq AS a,
        list_filter(z.itemset, lambda i: NOT list_contains(x.itemset, i)) AS rhs
    FROM frequent z JOIN frequent x ON x.grp = z.grp AND list_has_all(z.itemset, x.itemset)),
split AS MATERIALIZED (
    SELECT h.*, y.freq AS b FROM halved h JOIN frequent y ON y.grp = h.grp AND y.itemset = rhs)"""


def header_baskets_cte(group_expr: str = "0") -> str:
    """Build CTEs with one basket per receipt header, grouped by a SQL expression on the header."""
    return f"""{RECEIPT_ITEMS},
basket AS (SELECT DISTINCT receipt_id AS id, {group_expr} AS grp FROM receipts)"""


def order_baskets_cte(part_col: str) -> str:
    """Build CTEs with one basket per warehouse order, using its parts' ``part_col`` values as items."""
    return f"""
basket AS (SELECT DISTINCT l_orderkey AS id, 0 AS grp FROM lineitem),
held AS (
    SELECT DISTINCT l_orderkey AS id, {part_col} AS item FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE {part_col} IS NOT NULL)"""


def frequent_itemsets_cte(min_count: str, max_len: int | None = None) -> str:
    """Build the ``frequent(grp, n, itemset, freq)`` CTE. ``min_count`` is a SQL expression on the group size ``n``."""
    can_extend = "true" if max_len is None else f"len(itemset) < {max_len}"
    return f"""{SIZES},
grown(grp, n, itemset, ids) AS (
    SELECT grp, n, [item], list(id)
    FROM basket JOIN held USING (id) JOIN size USING (grp)
    GROUP BY grp, n, item HAVING count(*) >= {min_count}
    UNION ALL
    SELECT grp, n, list_append(itemset, item), list(id)
    FROM (SELECT grp, n, itemset, unnest(ids) AS id FROM grown WHERE {can_extend}) JOIN held USING (id)
    WHERE item > itemset[-1]
    GROUP BY grp, n, itemset, item HAVING count(*) >= {min_count}),
frequent AS MATERIALIZED (SELECT grp, n, itemset, len(ids) AS freq FROM grown)"""


def select_itemsets(sep: str = ",") -> str:
    """Build a SELECT that returns the frequent itemsets in the flat output format."""
    return f"""
SELECT array_to_string(f.itemset, '{sep}') AS itemset, len(f.itemset)::INT AS n_items, freq,
    freq / n AS support
FROM frequent f"""


def select_rules(min_confidence: float, sep: str = ",") -> str:
    """Build a SELECT that returns the association rules meeting ``min_confidence`` in the flat output format."""
    return f"""
SELECT array_to_string(lhs, '{sep}') AS antecedent, array_to_string(rhs, '{sep}') AS consequent,
    freq, freq / n AS support, freq / a AS confidence, freq * n / (a * b) AS lift
FROM split WHERE freq >= {min_confidence} * a"""
