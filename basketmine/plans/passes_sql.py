"""DuckDB SQL equivalents of the exact queries in ``plans.passes``."""

from basketmine.plans.common_sql import (
    CART_BASKETS,
    CART_ITEMS,
    MATCHED,
    RECEIPT_BASKETS,
    RECEIPT_ITEMS,
    SIZES,
    WATCHED,
    frequent_itemsets_cte,
    select_itemsets,
)

_CHUNKED = f"""{RECEIPT_ITEMS},
whole AS (
    SELECT count(DISTINCT receipt_id) AS total, greatest(4, (total + 99999) // 100000) AS k,
        ceil(0.005 * total)::BIGINT AS min_count
    FROM receipt_lines),
basket AS (
    SELECT DISTINCT receipt_id AS id, ((receipt_id % k + k) % k)::INT AS grp
    FROM (SELECT receipt_id, (SELECT k FROM whole) AS k FROM receipt_lines))"""

_LOCAL_MIN_COUNT = (
    "((SELECT min_count FROM whole) * n - 1) // (SELECT total FROM whole) + 1"
)

CHUNK_THRESHOLDS = f"""
WITH {_CHUNKED}, {SIZES}
SELECT grp AS chunk_id, n AS n_baskets, {_LOCAL_MIN_COUNT} AS local_min_count FROM size"""

LOCAL_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_CHUNKED}, {frequent_itemsets_cte(_LOCAL_MIN_COUNT)}
SELECT grp AS chunk_id, array_to_string(itemset, ',') AS itemset, freq FROM frequent"""

FIRST_PASS_CANDIDATES = f"""
WITH RECURSIVE {_CHUNKED}, {frequent_itemsets_cte(_LOCAL_MIN_COUNT)}
SELECT DISTINCT array_to_string(f.itemset, ',') AS itemset, len(f.itemset)::INT AS n_items
FROM frequent f"""

FALSE_CANDIDATE_AUDIT = f"""
WITH RECURSIVE {_CHUNKED}, {frequent_itemsets_cte(_LOCAL_MIN_COUNT)},
candidate AS (SELECT itemset, count(*) AS votes FROM frequent GROUP BY itemset), {MATCHED}
SELECT len(itemset)::INT AS n_items, count(*) AS n_candidates,
    count(*) FILTER (freq >= (SELECT min_count FROM whole)) AS n_frequent,
    count(*) FILTER (freq < (SELECT min_count FROM whole)) AS n_false,
    count(*) FILTER (votes = (SELECT count(*) FROM size)) AS n_everywhere
FROM candidate JOIN (SELECT itemset, count(*) AS freq FROM matched GROUP BY itemset) USING (itemset)
GROUP BY n_items"""

CANDIDATE_MATCHES = f"""
WITH {CART_ITEMS}, {WATCHED}, {MATCHED}
SELECT id AS cart_id, array_to_string(m.itemset, ',') AS itemset, len(m.itemset)::INT AS n_items
FROM matched m"""

CANDIDATE_COUNTS_BY_CHUNK = f"""
WITH {_CHUNKED}, {WATCHED}, {MATCHED}
SELECT grp AS chunk_id, array_to_string(itemset, ',') AS itemset, count(*) AS freq
FROM matched JOIN basket USING (id) GROUP BY ALL"""

CANDIDATE_COUNTS = f"""
WITH {RECEIPT_ITEMS}, {WATCHED}, {MATCHED}
SELECT array_to_string(itemset, ',') AS itemset, count(id) AS freq
FROM candidate LEFT JOIN matched USING (itemset) GROUP BY ALL"""

FREQUENT_CANDIDATES = f"""
WITH {RECEIPT_BASKETS}, {WATCHED}, {MATCHED},
frequent AS (
    SELECT itemset, count(*) AS freq, (SELECT count(*) FROM basket) AS n FROM matched GROUP BY itemset)
{select_itemsets()} WHERE freq >= 0.002 * n"""

FREQUENT_CART_ITEMSETS = f"""
WITH RECURSIVE {CART_BASKETS}, {frequent_itemsets_cte("0.005 * n")}
{select_itemsets()}"""
