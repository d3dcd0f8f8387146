"""DuckDB SQL equivalents of the queries in ``plans.trends``."""

from basketmine.plans.common_sql import (
    MATCHED,
    PAIRS,
    RECEIPT_ITEMS,
    SINGLES,
    SPLITS,
    frequent_itemsets_cte,
    header_baskets_cte,
    select_itemsets,
)

_UTC_TIME = "timezone('UTC', bought_at)"

TIME_OF_WEEK_RULES = f"""
WITH {header_baskets_cte(f"[isodow({_UTC_TIME}) // 6, hour({_UTC_TIME}) // 6]")}, {SINGLES}
SELECT grp[1] = 1 AS is_weekend, grp[2]::INT AS day_part, item AS sku, freq, freq / n AS confidence,
    freq * total / (n * overall) AS lift
FROM (
    SELECT *, sum(freq) OVER (PARTITION BY item) AS overall, (SELECT count(*) FROM basket) AS total
    FROM single)
WHERE freq >= greatest(5, 0.005 * n) AND 2 * freq * total >= 3 * n * overall"""

RULE_HOLDOUT = f"""
WITH RECURSIVE {RECEIPT_ITEMS},
basket AS (
    SELECT DISTINCT receipt_id AS id, 0 AS grp FROM receipts
    WHERE bought_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'),
{frequent_itemsets_cte("0.005 * n")}, {SPLITS},
candidate AS (SELECT itemset FROM frequent), {MATCHED},
later AS (
    SELECT itemset, count(*) AS hits FROM matched
    WHERE id IN (SELECT receipt_id FROM receipts EXCEPT SELECT id FROM basket) GROUP BY itemset)
SELECT array_to_string(lhs, ',') AS antecedent, rhs[1] AS consequent, freq AS train_freq,
    freq / a AS train_confidence, coalesce(x.hits, 0) AS test_matches, coalesce(z.hits, 0) AS test_freq,
    test_freq / x.hits AS test_confidence
FROM split LEFT JOIN later x ON x.itemset = lhs LEFT JOIN later z ON z.itemset = list_sort(lhs || rhs)
WHERE len(rhs) = 1 AND freq >= 0.6 * a"""

EMERGING_ITEMSETS = f"""
WITH RECURSIVE {header_baskets_cte("bought_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'")},
{frequent_itemsets_cte("0.005 * n")},
candidate AS (SELECT DISTINCT itemset FROM frequent), {MATCHED},
counted AS (
    SELECT itemset, count(*) FILTER (NOT grp) AS early_freq, count(*) FILTER (grp) AS late_freq,
        (SELECT n FROM size WHERE NOT grp) AS n_early, (SELECT n FROM size WHERE grp) AS n_late
    FROM matched JOIN basket USING (id) GROUP BY itemset)
SELECT array_to_string(itemset, ',') AS itemset, early_freq, late_freq,
    late_freq * n_early / nullif(early_freq * n_late, 0) AS growth,
    CASE
        WHEN late_freq >= 0.005 * n_late AND late_freq * n_early >= 2 * early_freq * n_late
        THEN 'rising'
        WHEN early_freq >= 0.005 * n_early AND early_freq * n_late >= 2 * late_freq * n_early
        THEN 'falling' END AS trend
FROM counted WHERE trend IS NOT NULL"""

MONTHLY_RULE_HISTORY = f"""
WITH {header_baskets_cte(f"date_trunc('month', {_UTC_TIME})::DATE")}, {PAIRS},
monthly AS (SELECT grp, a, b, freq, freq >= greatest(0.01 * n, 0.5 * freq_a) AS holds FROM pair)
SELECT a AS antecedent, b AS consequent, grp AS month_start, coalesce(j.freq, 0) AS freq,
    coalesce(j.freq, 0) / matches AS confidence, coalesce(holds, false) AS holds
FROM (SELECT DISTINCT a, b, unnest((SELECT list(grp) FROM size)) AS grp FROM monthly WHERE holds)
LEFT JOIN monthly j USING (grp, a, b)
LEFT JOIN (SELECT grp, item AS a, freq AS matches FROM single) USING (grp, a)"""

SEQUENTIAL_PATTERNS = """
WITH RECURSIVE
bought AS (
    SELECT DISTINCT shopper_id, bought_at, sku FROM receipts JOIN receipt_lines USING (receipt_id)
    WHERE shopper_id IS NOT NULL AND sku IS NOT NULL),
whole AS (SELECT count(DISTINCT shopper_id) AS n FROM receipts),
path(shopper_id, steps, reached_at) AS (
    SELECT shopper_id, [sku], min(bought_at) FROM bought GROUP BY shopper_id, sku
    QUALIFY count(*) OVER (PARTITION BY sku) >= 0.05 * (SELECT n FROM whole)
    UNION ALL
    SELECT shopper_id, list_append(steps, sku), min(bought_at)
    FROM path JOIN bought USING (shopper_id) WHERE len(steps) < 3 AND bought_at > reached_at
    GROUP BY shopper_id, steps, sku
    QUALIFY count(*) OVER (PARTITION BY steps, sku) >= 0.05 * (SELECT n FROM whole))
SELECT array_to_string(steps, ',') AS sku_sequence, len(steps)::INT AS n_steps, count(*) AS n_shoppers,
    count(*) / (SELECT n FROM whole) AS support
FROM path WHERE len(steps) > 1 GROUP BY steps"""

NEXT_VISIT_RULES = """
WITH
step AS (
    SELECT list_distinct(list(sku)) AS earlier,
        lead(earlier) OVER (PARTITION BY shopper_id ORDER BY bought_at) AS later
    FROM receipts LEFT JOIN receipt_lines USING (receipt_id) WHERE shopper_id IS NOT NULL
    GROUP BY shopper_id, bought_at QUALIFY later IS NOT NULL),
before AS (SELECT unnest(earlier) AS antecedent, later FROM step),
counted AS (
    SELECT antecedent, consequent, count(*) AS freq, (SELECT count(*) FROM step) AS n
    FROM (SELECT antecedent, unnest(later) AS consequent FROM before) GROUP BY antecedent, consequent)
SELECT antecedent, consequent, freq, freq / a AS confidence, freq * n / (a * b) AS lift
FROM counted
JOIN (SELECT antecedent, count(*) AS a FROM before GROUP BY ALL) USING (antecedent)
JOIN (
    SELECT consequent, count(*) AS b FROM (SELECT unnest(later) AS consequent FROM step) GROUP BY ALL
) USING (consequent)
WHERE freq >= greatest(3, 0.001 * n) AND freq * n >= 2 * a * b"""

REPURCHASE_INTERVALS = f"""
SELECT sku, count(DISTINCT shopper_id) AS n_shoppers,
    count(DISTINCT shopper_id) FILTER (gap IS NOT NULL) AS n_repeaters,
    count(gap) AS n_gaps, median(gap) AS median_days
FROM (
    SELECT sku, shopper_id, bought_on - lag(bought_on) OVER (PARTITION BY sku, shopper_id ORDER BY bought_on) AS gap
    FROM (
        SELECT DISTINCT sku, shopper_id, {_UTC_TIME}::DATE AS bought_on
        FROM receipts JOIN receipt_lines USING (receipt_id) WHERE sku IS NOT NULL AND shopper_id IS NOT NULL))
GROUP BY sku"""

EVENT_SESSION_ITEMSETS = f"""
WITH RECURSIVE
paused AS (
    SELECT user_id, ts, event_type,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) > 1800000000 AS opens
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
event AS (
    SELECT user_id || '/' || count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS id,
        event_type
    FROM paused),
basket AS (SELECT DISTINCT id, 0 AS grp FROM event),
held AS (SELECT DISTINCT id, event_type AS item FROM event WHERE event_type IS NOT NULL),
{frequent_itemsets_cte("0.001 * n")}
{select_itemsets()}"""
