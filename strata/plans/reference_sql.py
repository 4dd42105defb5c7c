"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one query over the source tables, registered as views under
their own names; the tests compare the Spark jobs with them. Shared steps are
common table expressions: the strict date parse, silver clean and the
erasure keys.
"""

# The feed with sale_date parsed strictly as yyyy-MM-dd (NULL otherwise).
PARSED_FEED_CTE = """
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date
         THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date)
  FROM sale_records
)"""

# Valid rows and silver clean: one row per sale id, first in the tie-break order.
SILVER_CLEAN_CTE = PARSED_FEED_CTE + """,
valid AS (SELECT * FROM parsed WHERE sale_id IS NOT NULL AND units > 0 AND total_price > 0),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
      sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
      customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
      unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
      source_file ASC NULLS LAST, batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
)"""

# Distinct erasure keys: trimmed, upper-cased customer ids of the requests.
REQUEST_KEYS_CTE = """
request_keys AS (SELECT DISTINCT upper(trim(customer_id)) AS customer_key FROM erasure_requests)"""


def _gold(source: str) -> str:
    return f"""
SELECT sale_date, store_id, channel,
       CAST(SUM(TRY_CAST(total_price AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS revenue,
       SUM(units) AS total_units
FROM {source} GROUP BY sale_date, store_id, channel"""


NORMALIZED_SALE_DATES_SQL = "WITH" + PARSED_FEED_CTE + """
SELECT r.sale_id, r.sale_date AS sale_date_raw,
       CASE WHEN regexp_full_match(r.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND strftime(try_strptime(r.sale_date, '%Y-%m-%d'), '%Y-%m-%d') = r.sale_date
            THEN CAST(try_strptime(r.sale_date, '%Y-%m-%d') AS DATE) END AS sale_date
FROM sale_records r"""

VALID_ROWS_SQL = "WITH" + SILVER_CLEAN_CTE + "\nSELECT * FROM valid"

UNDECIDED_ROWS_SQL = "WITH" + PARSED_FEED_CTE + """
SELECT * FROM parsed
WHERE sale_id IS NOT NULL AND (units IS NULL OR total_price IS NULL)
  AND NOT coalesce(units <= 0, false) AND NOT coalesce(total_price <= 0, false)"""

QUARANTINE_ROWS_SQL = "WITH" + PARSED_FEED_CTE + """
SELECT * FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0"""

SILVER_CLEAN_SQL = "WITH" + SILVER_CLEAN_CTE + "\nSELECT * FROM clean"

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT (sale_date, store_id, channel, customer_id, product, units, unit_price, total_price)) AS BIGINT) AS versions,
       CAST(COUNT(*) FILTER (WHERE units > 0 AND total_price > 0) AS BIGINT) AS valid_count,
       COUNT(DISTINCT (sale_date, store_id, channel, customer_id, product, units, unit_price, total_price)) > 1 AS conflicting
FROM sale_records WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) >= 2"""

QUARANTINE_REASONS_SQL = "WITH" + PARSED_FEED_CTE + """,
q AS (SELECT * FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0)
SELECT sale_id IS NULL AS null_sale_id, coalesce(units <= 0, false) AS units_not_positive,
       coalesce(total_price <= 0, false) AS total_not_positive, CAST(COUNT(*) AS BIGINT) AS row_count
FROM q GROUP BY ALL"""

ROW_ACCOUNTING_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT CAST((SELECT COUNT(*) FROM parsed) AS BIGINT) AS input_rows,
       CAST((SELECT COUNT(*) FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0) AS BIGINT) AS quarantined_rows,
       CAST((SELECT COUNT(*) FROM parsed WHERE sale_id IS NOT NULL AND (units IS NULL OR total_price IS NULL)
             AND NOT coalesce(units <= 0, false) AND NOT coalesce(total_price <= 0, false)) AS BIGINT) AS undecided_rows,
       CAST((SELECT COUNT(*) FROM valid) AS BIGINT) AS valid_rows,
       CAST((SELECT COUNT(*) FROM clean) AS BIGINT) AS clean_rows,
       CAST((SELECT COUNT(*) FROM valid) - (SELECT COUNT(*) FROM clean) AS BIGINT) AS dropped_duplicates,
       true AS balanced"""

LATE_ARRIVAL_SQL = "WITH" + PARSED_FEED_CTE + """
SELECT sale_date,
       CASE WHEN lag < 0 THEN 'early' WHEN lag <= 1 THEN 'on_time' WHEN lag <= 7 THEN 'late'
            WHEN lag <= 30 THEN 'very_late' ELSE 'stale' END AS lag_bucket,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT sale_date, CAST(timezone('UTC', ingested_at) AS DATE) - sale_date AS lag FROM parsed WHERE sale_date IS NOT NULL)
GROUP BY ALL"""

GOLD_DAILY_STORE_SALES_SQL = "WITH" + SILVER_CLEAN_CTE + _gold("clean")

WEEK_OF_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT * FROM clean WHERE sale_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-01'"""

GOLD_FOR_WEEK_SQL = "WITH" + SILVER_CLEAN_CTE + ",\nweek AS (SELECT * FROM clean WHERE sale_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-01')" + _gold("week")

GOLD_TOTALS_SQL = "WITH" + SILVER_CLEAN_CTE + ",\ngold AS (" + _gold("clean") + """)
SELECT CAST((SELECT SUM(TRY_CAST(total_price AS DECIMAL(28,2))) FROM clean) AS DECIMAL(38,2)) AS silver_revenue,
       CAST((SELECT SUM(revenue) FROM gold) AS DECIMAL(38,2)) AS gold_revenue,
       (SELECT SUM(units) FROM clean) AS silver_units,
       (SELECT SUM(total_units) FROM gold) AS gold_units,
       CAST((SELECT COUNT(*) FROM gold) AS BIGINT) AS gold_rows,
       true AS balanced"""

BRONZE_ROWS_SQL = "SELECT * FROM sale_records"

ERASED_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """
SELECT * FROM clean
WHERE customer_id IS NULL OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys)"""

GOLD_AFTER_ERASURE_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """,
erased AS (SELECT * FROM clean
           WHERE customer_id IS NULL OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys))""" + _gold("erased")

SILVER_WITHOUT_SUBJECT_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT * FROM clean WHERE customer_id IS DISTINCT FROM 'C0000000001'"""

PSEUDONYMIZED_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """
SELECT * REPLACE (CASE WHEN upper(trim(customer_id)) IN (SELECT customer_key FROM request_keys)
                       THEN NULL ELSE customer_id END AS customer_id)
FROM clean"""

ERASURE_SUBJECTS_SQL = """
SELECT upper(trim(customer_id)) AS customer_key, MIN(requested_at) AS first_requested_at,
       CAST(COUNT(*) AS BIGINT) AS request_count,
       upper(trim(customer_id)) IN (SELECT upper(trim(customer_id)) FROM sale_records WHERE customer_id IS NOT NULL) AS found
FROM erasure_requests GROUP BY 1"""

PARTITION_ROWS_AFTER_DECEMBER_OVERWRITE_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT sale_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM clean
WHERE sale_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY sale_date"""

MERGE_KEY_CHECK_SQL = """
WITH m AS (SELECT DISTINCT ON (correction_id) * FROM sale_corrections WHERE sale_id IS NOT NULL),
top AS (SELECT sale_id, MAX(changed_at) AS latest FROM m GROUP BY sale_id)
SELECT m.sale_id, CAST(COUNT(*) AS BIGINT) AS message_count,
       CAST(COUNT(*) FILTER (WHERE op = 'UPSERT') AS BIGINT) AS upsert_count,
       CAST(COUNT(*) FILTER (WHERE op = 'DELETE') AS BIGINT) AS delete_count,
       COUNT(*) FILTER (WHERE changed_at = top.latest) >= 2 AS latest_tied
FROM m JOIN top USING (sale_id) GROUP BY m.sale_id HAVING COUNT(*) >= 2"""

# Latest message per sale (largest changed_at, then correction_id), dates parsed.
_LATEST_MESSAGES = """
msgs AS (SELECT DISTINCT ON (correction_id) * FROM sale_corrections WHERE sale_id IS NOT NULL {only}),
latest AS (
  SELECT * EXCLUDE (rn) REPLACE (
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date
         THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date)
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, correction_id DESC) AS rn FROM msgs)
  WHERE rn = 1
)"""

_APPLY = """
SELECT coalesce(c.sale_id, l.sale_id) AS sale_id,
       CASE WHEN l.op = 'UPSERT' THEN l.sale_date ELSE c.sale_date END AS sale_date,
       CASE WHEN l.op = 'UPSERT' THEN l.store_id ELSE c.store_id END AS store_id,
       CASE WHEN l.op = 'UPSERT' THEN l.channel ELSE c.channel END AS channel,
       CASE WHEN l.op = 'UPSERT' THEN l.customer_id ELSE c.customer_id END AS customer_id,
       CASE WHEN l.op = 'UPSERT' THEN l.product ELSE c.product END AS product,
       CASE WHEN l.op = 'UPSERT' THEN l.units ELSE c.units END AS units,
       CASE WHEN l.op = 'UPSERT' THEN l.unit_price ELSE c.unit_price END AS unit_price,
       CASE WHEN l.op = 'UPSERT' THEN l.total_price ELSE c.total_price END AS total_price,
       c.promo_code, c.source_file, c.batch_id, c.ingested_at
FROM clean c FULL OUTER JOIN latest l ON c.sale_id = l.sale_id
WHERE l.op IS NULL OR l.op = 'UPSERT'"""

MERGED_LATEST_UPSERTS_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _LATEST_MESSAGES.format(only="AND op = 'UPSERT'") + _APPLY

APPLIED_CHANGE_FEED_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _LATEST_MESSAGES.format(only="") + _APPLY


_RANKED = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY {first}
    sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
    customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
    unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
    source_file ASC NULLS LAST, batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
  FROM valid
)"""

DROPPED_DUPLICATES_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _RANKED.format(first="") + """
SELECT * EXCLUDE (rn) FROM ranked WHERE rn > 1"""

LATEST_DELIVERY_PER_SALE_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _RANKED.format(first="ingested_at DESC,") + """
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""

FIRST_DELIVERY_PER_SALE_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _RANKED.format(first="ingested_at ASC,") + """
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""

BOTH_BRONZE_VERSIONS_SQL = """
SELECT CAST(0 AS BIGINT) AS version, * FROM sale_records
UNION ALL
SELECT CAST(1 AS BIGINT) AS version, * FROM sale_records WHERE ingested_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'"""

LATEST_EXTRACT_SQL = """
SELECT sale_id, sale_date, store_id, channel, customer_id, product, units,
       CAST(NULL AS DOUBLE) AS unit_price, total_price, promo_code
FROM sale_records WHERE ingested_at >= TIMESTAMPTZ '2024-11-15 00:00:00+00'"""

DAILY_APPEND_VERSIONS_SQL = """
WITH days AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, COUNT(*) AS n FROM sale_records GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY load_date) - 1 AS BIGINT) AS version, load_date,
       CAST(n AS BIGINT) AS rows_appended,
       CAST(SUM(n) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows
FROM days"""

SILVER_AFTER_BOTH_ERASURES_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """
SELECT * FROM clean
WHERE customer_id IS DISTINCT FROM 'C0000000001'
  AND (customer_id IS NULL OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys))"""

ERASED_ROWS_DIFF_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """
SELECT 'removed' AS change, * FROM clean
WHERE customer_id = 'C0000000001' OR upper(trim(customer_id)) IN (SELECT customer_key FROM request_keys)"""

GOLD_AFTER_CORRECTIONS_SQL = "WITH" + SILVER_CLEAN_CTE + "," + _LATEST_MESSAGES.format(only="") + ",\napplied AS (" + _APPLY + ")" + _gold("applied")

ERASURE_LOSSES_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """,
layers AS (
  SELECT 'bronze' AS layer, customer_id FROM sale_records
  UNION ALL SELECT 'silver_quarantine', customer_id FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0
  UNION ALL SELECT 'silver_clean', customer_id FROM clean)
SELECT layer, CAST(COUNT(*) AS BIGINT) AS rows_before,
       CAST(COUNT(*) FILTER (WHERE upper(trim(customer_id)) IN (SELECT customer_key FROM request_keys)) AS BIGINT) AS rows_removed,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys)) AS BIGINT) AS rows_after
FROM layers GROUP BY layer"""

ERASURE_AUDIT_SQL = "WITH" + SILVER_CLEAN_CTE + """,
q AS (SELECT * FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0),
r AS (SELECT request_id, upper(trim(customer_id)) AS customer_key FROM erasure_requests)
SELECT r.request_id, r.customer_key,
  CAST((SELECT COUNT(*) FROM sale_records s WHERE upper(trim(s.customer_id)) = r.customer_key) AS BIGINT) AS bronze_rows,
  CAST((SELECT COUNT(*) FROM q WHERE upper(trim(q.customer_id)) = r.customer_key) AS BIGINT) AS quarantine_rows,
  CAST((SELECT COUNT(*) FROM clean c WHERE upper(trim(c.customer_id)) = r.customer_key) AS BIGINT) AS silver_rows_before,
  CAST(0 AS BIGINT) AS silver_rows_after
FROM r"""


def _validation(source: str, rule_filter: str) -> str:
    """Contract results over ``source`` for the rules of ``quality_rules`` matching ``rule_filter``."""
    return f""",
cells AS (
  SELECT * FROM (
    SELECT CAST(sale_id AS VARCHAR) AS sale_id, CAST(sale_date AS VARCHAR) AS sale_date, store_id, channel,
           customer_id, product, CAST(units AS VARCHAR) AS units, CAST(unit_price AS VARCHAR) AS unit_price,
           CAST(total_price AS VARCHAR) AS total_price, promo_code
    FROM {source})
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (sale_id, sale_date, store_id, channel, customer_id, product,
                                               units, unit_price, total_price, promo_code))),
per_value AS (SELECT column_name, v, COUNT(*) AS c FROM cells GROUP BY ALL),
counted AS (
  SELECT r.rule_id, r.kind, r.column_name, SUM(p.c) AS n,
         coalesce(SUM(p.c) FILTER (WHERE p.v IS NULL), 0) AS nulls,
         coalesce(SUM(p.c) FILTER (WHERE p.v IS NOT NULL AND (
             (r.kind = 'unique' AND p.c >= 2)
          OR (r.kind = 'between' AND ((r.min_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) < r.min_value)
                                   OR (r.max_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) > r.max_value)))
          OR (r.kind = 'in_set' AND NOT list_contains(r.value_set, p.v)))), 0) AS bad
  FROM quality_rules r JOIN per_value p ON p.column_name = r.column_name
  WHERE {rule_filter}
  GROUP BY ALL),
results AS (
  SELECT rule_id, kind, column_name, CAST(n AS BIGINT) AS element_count,
         CAST(CASE WHEN kind = 'not_null' THEN 0 ELSE nulls END AS BIGINT) AS missing_count,
         CAST(CASE WHEN kind = 'not_null' THEN nulls ELSE bad END AS BIGINT) AS unexpected_count,
         CASE WHEN kind = 'not_null' THEN n ELSE n - nulls END AS denominator
  FROM counted)
SELECT rule_id, kind, column_name, element_count, missing_count, unexpected_count,
       CASE WHEN denominator > 0 THEN CAST(100.0 AS DOUBLE) * unexpected_count / denominator END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM results"""


CONTRACT = "r.suite = 'silver_contract'"
NOT_NULL_ON_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT + " AND r.kind = 'not_null'")
UNIQUE_ON_FEED_SQL = "WITH" + PARSED_FEED_CTE + _validation("sale_records", CONTRACT + " AND r.kind = 'unique'")
RANGES_ON_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", "r.kind = 'between'")
ALLOWED_VALUES_ON_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", "r.kind = 'in_set'")
CONTRACT_ON_FEED_SQL = "WITH" + PARSED_FEED_CTE + _validation("parsed", CONTRACT)
EXTENDED_ON_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", "r.suite = 'extended'")
CONTRACT_ON_SILVER_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT)
CONTRACT_VERDICT_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT).replace(
    "\nSELECT rule_id, kind, column_name, element_count", ",\nfinal AS (SELECT rule_id, kind, column_name, element_count", 1
) + """)
SELECT bool_and(success) AS passed,
       coalesce(list_sort(list(rule_id) FILTER (WHERE NOT success)), []) AS failed_rules,
       CAST(COUNT(*) AS INTEGER) AS rules_evaluated
FROM final"""


ROWS_PER_BATCH_SQL = "SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM sale_records GROUP BY batch_id"

TOP_OFFENDING_VALUES_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT).split("\ncounted AS (")[0] + """
offending AS (
  SELECT r.rule_id, p.v, p.c FROM quality_rules r JOIN per_value p ON p.column_name = r.column_name
  WHERE r.suite = 'silver_contract' AND (
       (r.kind = 'not_null' AND p.v IS NULL)
    OR (r.kind = 'unique' AND p.v IS NOT NULL AND p.c >= 2)
    OR (r.kind = 'between' AND p.v IS NOT NULL
        AND ((r.min_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) < r.min_value)
          OR (r.max_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) > r.max_value)))
    OR (r.kind = 'in_set' AND p.v IS NOT NULL AND NOT list_contains(r.value_set, p.v)))),
ranked AS (
  SELECT rule_id, v, c, row_number() OVER (PARTITION BY rule_id ORDER BY c DESC, TRY_CAST(v AS DOUBLE) ASC NULLS FIRST, v ASC NULLS FIRST) AS rank
  FROM offending)
SELECT rule_id, CAST(rank AS INTEGER) AS rank, v AS value, CAST(c AS BIGINT) AS count FROM ranked WHERE rank <= 20"""

LAYER_SUMMARY_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT).replace(
    "\nSELECT rule_id, kind, column_name, element_count", ",\nfinal AS (SELECT rule_id, kind, column_name, element_count", 1
) + """),
gate AS (SELECT bool_and(success) AS passed FROM final),
""" + REQUEST_KEYS_CTE.strip() + """,
counts AS (
  SELECT 'bronze' AS layer, COUNT(*) AS n, 0 AS ord FROM sale_records
  UNION ALL SELECT 'silver_quarantine', COUNT(*), 1 FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0
  UNION ALL SELECT 'undecided', COUNT(*), 2 FROM parsed WHERE sale_id IS NOT NULL AND (units IS NULL OR total_price IS NULL)
        AND NOT coalesce(units <= 0, false) AND NOT coalesce(total_price <= 0, false)
  UNION ALL SELECT 'duplicates_dropped', (SELECT COUNT(*) FROM valid) - (SELECT COUNT(*) FROM clean), 3
  UNION ALL SELECT 'silver_clean', COUNT(*), 4 FROM clean
  UNION ALL SELECT 'gold', COUNT(*), 5 FROM (SELECT DISTINCT sale_date, store_id, channel FROM clean)
  UNION ALL SELECT 'silver_clean_erased', COUNT(*), 6 FROM clean
        WHERE customer_id IS NULL OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys))
SELECT layer,
       CAST(CASE WHEN layer IN ('gold', 'silver_clean_erased') AND NOT (SELECT passed FROM gate) THEN NULL ELSE n END AS BIGINT) AS row_count,
       CASE WHEN layer IN ('undecided', 'duplicates_dropped') THEN false
            WHEN layer IN ('gold', 'silver_clean_erased') THEN (SELECT passed FROM gate) ELSE true END AS written,
       (SELECT passed FROM gate) AS gate_passed
FROM counts"""


def _validation_by(source: str, key: str, rule_filter: str) -> str:
    """Contract results over ``source`` per value of ``key`` (each group checked on its own)."""
    return f""",
cells AS (
  SELECT * FROM (
    SELECT {key} AS grp, CAST(sale_id AS VARCHAR) AS sale_id, CAST(sale_date AS VARCHAR) AS sale_date, store_id,
           channel, customer_id, product, CAST(units AS VARCHAR) AS units, CAST(unit_price AS VARCHAR) AS unit_price,
           CAST(total_price AS VARCHAR) AS total_price, promo_code
    FROM {source})
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (sale_id, sale_date, store_id, channel, customer_id, product,
                                               units, unit_price, total_price, promo_code))),
per_value AS (SELECT grp, column_name, v, COUNT(*) AS c FROM cells GROUP BY ALL),
counted AS (
  SELECT p.grp, r.rule_id, r.kind, r.column_name, SUM(p.c) AS n,
         coalesce(SUM(p.c) FILTER (WHERE p.v IS NULL), 0) AS nulls,
         coalesce(SUM(p.c) FILTER (WHERE p.v IS NOT NULL AND (
             (r.kind = 'unique' AND p.c >= 2)
          OR (r.kind = 'between' AND ((r.min_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) < r.min_value)
                                   OR (r.max_value IS NOT NULL AND TRY_CAST(p.v AS DOUBLE) > r.max_value)))
          OR (r.kind = 'in_set' AND NOT list_contains(r.value_set, p.v)))), 0) AS bad
  FROM quality_rules r JOIN per_value p ON p.column_name = r.column_name
  WHERE {rule_filter}
  GROUP BY ALL),
results AS (
  SELECT grp, rule_id, kind, column_name, CAST(n AS BIGINT) AS element_count,
         CAST(CASE WHEN kind = 'not_null' THEN nulls ELSE bad END AS BIGINT) AS unexpected_count
  FROM counted)"""


PARTITION_QUALITY_ROLLUP_SQL = "WITH" + SILVER_CLEAN_CTE + _validation_by("clean", "sale_date", CONTRACT) + """
SELECT grp AS sale_date, column_name, CAST(COUNT(*) AS INTEGER) AS rules_evaluated,
       CAST(COUNT(*) FILTER (WHERE unexpected_count = 0) AS INTEGER) AS rules_passed,
       CAST(COUNT(*) FILTER (WHERE unexpected_count > 0) AS INTEGER) AS rules_failed
FROM results GROUP BY ALL"""

DAILY_LOAD_QUALITY_SQL = "WITH" + PARSED_FEED_CTE + """,
day_valid AS (
  SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date FROM parsed
  WHERE sale_id IS NOT NULL AND units > 0 AND total_price > 0),
day_clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, sale_id ORDER BY
      sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
      customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
      unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
      source_file ASC NULLS LAST, batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) AS rn
    FROM day_valid)
  WHERE rn = 1)""" + _validation_by("day_clean", "load_date", CONTRACT) + """
SELECT grp AS load_date, rule_id, element_count, unexpected_count, unexpected_count = 0 AS success FROM results
UNION ALL  -- days without a valid row pass every rule
SELECT d.load_date, r.rule_id, 0, 0, true
FROM (SELECT DISTINCT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date FROM parsed) d CROSS JOIN quality_rules r
WHERE d.load_date NOT IN (SELECT load_date FROM day_valid) AND """ + CONTRACT


RUN_QUALITY_ROLLUP_SQL = "WITH" + SILVER_CLEAN_CTE + """,
runs AS (SELECT 'bronze' AS run_id, * FROM parsed UNION ALL SELECT 'silver_clean' AS run_id, * FROM clean)""" + \
    _validation_by("runs", "run_id", CONTRACT) + """
SELECT grp AS run_id, column_name, CAST(COUNT(*) AS INTEGER) AS rules_evaluated,
       CAST(COUNT(*) FILTER (WHERE unexpected_count = 0) AS INTEGER) AS rules_passed,
       CAST(COUNT(*) FILTER (WHERE unexpected_count > 0) AS INTEGER) AS rules_failed
FROM results GROUP BY ALL"""

RERUN_VERSIONS_SQL = "WITH" + SILVER_CLEAN_CTE + _validation("clean", CONTRACT).replace(
    "\nSELECT rule_id, kind, column_name, element_count", ",\nfinal AS (SELECT rule_id, kind, column_name, element_count", 1
) + """),
gate AS (SELECT bool_and(success) AS passed FROM final),
""" + REQUEST_KEYS_CTE.strip() + """,
n AS (SELECT
  (SELECT COUNT(*) FROM sale_records) AS bronze,
  (SELECT COUNT(*) FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0) AS quarantine,
  (SELECT COUNT(*) FROM clean) AS clean,
  (SELECT COUNT(*) FROM (SELECT DISTINCT sale_date, store_id, channel FROM clean)) AS gold,
  (SELECT COUNT(*) FROM clean WHERE customer_id IS NULL
     OR upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys)) AS erased,
  (SELECT passed FROM gate) AS passed),
runs AS (SELECT * FROM range(2) t(run))
SELECT table_name, CAST(version AS BIGINT) AS version, operation, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'bronze' AS table_name, run AS version, 'WRITE' AS operation, bronze AS row_count FROM runs, n
  UNION ALL SELECT 'silver_quarantine', run, 'WRITE', quarantine FROM runs, n
  UNION ALL SELECT 'silver_clean', CASE WHEN passed THEN 2 * run ELSE run END, 'WRITE', clean FROM runs, n
  UNION ALL SELECT 'silver_clean', 2 * run + 1, 'DELETE', erased FROM runs, n WHERE passed
  UNION ALL SELECT 'gold', run, 'WRITE', gold FROM runs, n WHERE passed)"""

# Query name -> the SQL stating its result.
REJECTED_SALES_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN sale_id IS NULL THEN 'R1' END, CASE WHEN units < 1 THEN 'R3' END,
    CASE WHEN total_price < 0.01 THEN 'R4' END, CASE WHEN channel NOT IN ('STORE', 'ECOMMERCE') THEN 'R5' END,
    CASE WHEN sale_date IS NULL THEN 'R6' END, CASE WHEN customer_id IS NULL THEN 'R7' END,
    CASE WHEN product IS NULL THEN 'R8' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM clean)
WHERE len(failed_rules) > 0"""

MONTHLY_REPORT_SQL = "WITH" + SILVER_CLEAN_CTE + ",\ngold AS (" + _gold("clean") + """),
dated AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, * FROM gold),
levels AS (
  SELECT 'store' AS level, month, channel, store_id, SUM(revenue) AS revenue, SUM(total_units) AS total_units FROM dated GROUP BY ALL
  UNION ALL SELECT 'channel', month, channel, NULL, SUM(revenue), SUM(total_units) FROM dated GROUP BY ALL
  UNION ALL SELECT 'total', month, NULL, NULL, SUM(revenue), SUM(total_units) FROM dated GROUP BY ALL)
SELECT a.level, a.month, a.channel, a.store_id, CAST(a.revenue AS DECIMAL(38,2)) AS revenue, a.total_units,
       CAST(a.revenue AS DOUBLE) / nullif(CAST(t.revenue AS DOUBLE), 0) AS revenue_share,
       CAST(p.revenue AS DECIMAL(38,2)) AS previous_revenue
FROM levels a
LEFT JOIN levels t ON t.level = 'total' AND t.month IS NOT DISTINCT FROM a.month
LEFT JOIN levels p ON p.level = a.level AND p.month = a.month - INTERVAL 1 MONTH
  AND p.channel IS NOT DISTINCT FROM a.channel AND p.store_id IS NOT DISTINCT FROM a.store_id"""

DAILY_QUALITY_HISTORY_SQL = "SELECT r.rule_id, any_value(q.column_name) AS column_name, CAST(COUNT(*) AS BIGINT) AS runs," + """
       CAST(COUNT(*) FILTER (WHERE r.success) AS BIGINT) AS runs_passed,
       COUNT(*) FILTER (WHERE r.success) / COUNT(*) AS pass_rate,
       MAX(r.load_date) FILTER (WHERE NOT r.success) AS last_failed_run
FROM (""" + DAILY_LOAD_QUALITY_SQL + """) r JOIN quality_rules q USING (rule_id)
GROUP BY r.rule_id"""

# Versions 0, 1 and 3 of the fixed write sequence: silver clean, then without one customer, then that again.
RETAINED_VERSIONS_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + """,
held AS (SELECT customer_id, upper(trim(customer_id)) AS customer_key FROM clean
         WHERE upper(trim(customer_id)) IN (SELECT customer_key FROM request_keys WHERE customer_key IS NOT NULL))
SELECT v.version, v.timestamp, v.operation, CAST(COUNT(*) AS BIGINT) AS held_rows,
       CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS held_customers
FROM (VALUES (CAST(0 AS BIGINT), TIMESTAMP '2025-03-01 10:00:00', 'WRITE'),
             (CAST(1 AS BIGINT), TIMESTAMP '2025-03-01 11:00:00', 'DELETE'),
             (CAST(3 AS BIGINT), TIMESTAMP '2025-03-01 13:00:00', 'RESTORE')) v(version, timestamp, operation)
JOIN held ON v.version = 0 OR customer_id <> 'C0000000001'
GROUP BY ALL"""

# Whether a row breaks a row-level rule of the contract.
_BROKEN = """(coalesce(units < 1, false) OR coalesce(total_price < 0.01, false)
  OR coalesce(channel NOT IN ('STORE', 'ECOMMERCE'), false)
  OR sale_id IS NULL OR sale_date IS NULL OR customer_id IS NULL OR product IS NULL)"""

DOUBLE_SALES_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT MIN(sale_id) AS first_sale_id, list_sort(list(sale_id)) AS sale_ids, CAST(COUNT(*) AS BIGINT) AS sale_count,
  sale_date, store_id, channel, customer_id, product, units, unit_price, total_price
FROM clean GROUP BY ALL HAVING COUNT(*) > 1"""

SALE_PERIODS_SQL = "WITH" + SILVER_CLEAN_CTE + """,
messages AS (
  SELECT * FROM sale_corrections WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id, changed_at ORDER BY correction_id DESC) = 1),
steps AS (
  SELECT sale_id, NULL AS valid_from, 'UPSERT' AS op, sale_date, store_id, channel, customer_id, product, units, unit_price, total_price FROM clean
  UNION ALL
  SELECT sale_id, changed_at, op, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date
    THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END,
    store_id, channel, customer_id, product, units, unit_price, total_price FROM messages),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY sale_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM steps)
SELECT sale_id, valid_from, valid_to, valid_to IS NULL AS is_current,
  sale_date, store_id, channel, customer_id, product, units, unit_price, total_price
FROM ended WHERE op = 'UPSERT'"""

LAYERS_WITH_REJECTS_SQL = "WITH" + SILVER_CLEAN_CTE + "," + REQUEST_KEYS_CTE + "," + _LATEST_MESSAGES.format(only="") + ",\ncorrected AS (" + _APPLY + f"""),
accepted AS (SELECT * FROM corrected WHERE NOT {_BROKEN}),
layers AS (
  SELECT 'bronze' AS layer, total_price FROM sale_records
  UNION ALL SELECT 'silver_quarantine', total_price FROM parsed WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0
  UNION ALL SELECT 'silver_corrected', total_price FROM corrected
  UNION ALL SELECT 'silver_rejected', total_price FROM corrected WHERE {_BROKEN}
  UNION ALL SELECT 'silver_clean', total_price FROM accepted
  UNION ALL SELECT 'silver_clean_erased', total_price FROM accepted
    WHERE coalesce(upper(trim(customer_id)) NOT IN (SELECT customer_key FROM request_keys WHERE customer_key IS NOT NULL), true)),
gold AS (""" + _gold("accepted") + """)
SELECT layer, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(TRY_CAST(total_price AS DECIMAL(28,2))) AS DECIMAL(38,2)) AS revenue
FROM layers GROUP BY layer
UNION ALL SELECT 'gold', COUNT(*), CAST(SUM(revenue) AS DECIMAL(38,2)) FROM gold"""

GOLD_OF_ACCEPTED_LOADS_SQL = "WITH" + PARSED_FEED_CTE + f""",
accepted AS (
  SELECT * FROM parsed WHERE sale_id IS NOT NULL AND units > 0 AND total_price > 0 AND NOT {_BROKEN}
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC,
      sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
      customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
      unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
      source_file ASC NULLS LAST, batch_id ASC NULLS LAST) = 1)""" + _gold("accepted")

PURGED_VERSIONS_SQL = "WITH" + PARSED_FEED_CTE + "," + REQUEST_KEYS_CTE + """,
loads AS (SELECT 0 AS version, * FROM parsed WHERE ingested_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' UNION ALL SELECT 1, * FROM parsed),
clean AS (
  SELECT * FROM loads WHERE sale_id IS NOT NULL AND units > 0 AND total_price > 0
  QUALIFY row_number() OVER (PARTITION BY version, sale_id ORDER BY
      sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
      customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
      unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
      source_file ASC NULLS LAST, batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) = 1),
held AS (
  SELECT 'bronze' AS layer, version, customer_id FROM loads
  UNION ALL SELECT 'silver_quarantine', version, customer_id FROM loads WHERE sale_id IS NULL OR units <= 0 OR total_price <= 0
  UNION ALL SELECT 'silver_clean', version, customer_id FROM clean),
counts AS (SELECT layer, version, COUNT(*) AS n FROM held WHERE upper(trim(customer_id)) IN (SELECT customer_key FROM request_keys) GROUP BY ALL)
SELECT l.layer, CAST(v.version AS BIGINT) AS version, CASE v.version WHEN 2 THEN 'DELETE' ELSE 'WRITE' END AS operation,
  CAST(coalesce(n, 0) AS BIGINT) AS matched_rows, n IS NULL AS readable
FROM (VALUES ('bronze'), ('silver_quarantine'), ('silver_clean')) l(layer) CROSS JOIN range(3) v(version)
LEFT JOIN counts c ON c.layer = l.layer AND c.version = v.version"""

# Gold over the feed without the rows that one day loaded.
GOLD_WITHOUT_ONE_LOAD_SQL = "WITH" + SILVER_CLEAN_CTE.replace(
    "FROM sale_records", "FROM sale_records WHERE CAST(timezone('UTC', ingested_at) AS DATE) <> DATE '2024-11-30'") + _gold("clean")

COMPACTED_DATES_SQL = "WITH latest AS (" + LATEST_DELIVERY_PER_SALE_SQL + """)
SELECT sale_date, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS files_after FROM latest GROUP BY sale_date"""

# Silver clean and gold are computed anew for every load day.
REVENUE_REVISIONS_SQL = "WITH" + PARSED_FEED_CTE + """,
loads AS (SELECT DISTINCT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date FROM sale_records),
clean AS (
  SELECT l.load_date, p.* FROM parsed p JOIN loads l ON CAST(timezone('UTC', ingested_at) AS DATE) <= l.load_date
  WHERE sale_id IS NOT NULL AND units > 0 AND total_price > 0
  QUALIFY row_number() OVER (PARTITION BY l.load_date, sale_id ORDER BY
      sale_date ASC NULLS LAST, store_id ASC NULLS LAST, channel ASC NULLS LAST,
      customer_id ASC NULLS LAST, product ASC NULLS LAST, units ASC NULLS LAST,
      unit_price ASC NULLS LAST, total_price ASC NULLS LAST, promo_code ASC NULLS LAST,
      source_file ASC NULLS LAST, batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) = 1),
gold AS (
  SELECT load_date, sale_date, store_id, channel, CAST(SUM(TRY_CAST(total_price AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS revenue
  FROM clean GROUP BY ALL),
known AS (
  SELECT k.sale_date, k.store_id, k.channel, l.load_date, g.revenue
  FROM (SELECT DISTINCT sale_date, store_id, channel FROM gold) k CROSS JOIN loads l
  LEFT JOIN gold g ON g.load_date = l.load_date AND g.sale_date IS NOT DISTINCT FROM k.sale_date
    AND g.store_id IS NOT DISTINCT FROM k.store_id AND g.channel IS NOT DISTINCT FROM k.channel),
compared AS (SELECT *, lag(revenue) OVER (PARTITION BY sale_date, store_id, channel ORDER BY load_date) AS previous_revenue FROM known)
SELECT * FROM compared WHERE revenue IS DISTINCT FROM previous_revenue"""

PRODUCT_PAIRS_SQL = "WITH" + SILVER_CLEAN_CTE + """,
items AS (SELECT DISTINCT upper(trim(customer_id)) AS customer, sale_date, product FROM clean
          WHERE trim(customer_id) <> '' AND sale_date IS NOT NULL AND product IS NOT NULL),
single AS (SELECT product, COUNT(*) AS n FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS n
          FROM items a JOIN items b ON a.customer = b.customer AND a.sale_date = b.sale_date AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS baskets, CAST(a.n AS BIGINT) AS baskets_a, CAST(b.n AS BIGINT) AS baskets_b,
  CAST(p.n AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer, sale_date FROM items)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b"""

# Numbers of up to six decimals, compared as they are written.
MISPRICED_SALES_SQL = "WITH" + SILVER_CLEAN_CTE + """
SELECT sale_id, sale_date, store_id, channel, product, units, unit_price, total_price, units * unit_price AS expected_total
FROM clean WHERE isfinite(units) AND isfinite(unit_price) AND isfinite(total_price)
  AND abs(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(37,12))
    - CAST(CAST(units AS VARCHAR) AS DECIMAL(18,6)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,6))) > 0.01"""

QUERIES = {
    "withdraw_faulty_load": GOLD_WITHOUT_ONE_LOAD_SQL,
    "compact_silver_table": COMPACTED_DATES_SQL,
    "gold_revision_history": REVENUE_REVISIONS_SQL,
    "products_bought_together": PRODUCT_PAIRS_SQL,
    "mispriced_sales": MISPRICED_SALES_SQL,
    "suspected_double_sales": DOUBLE_SALES_SQL,
    "sale_change_history": SALE_PERIODS_SQL,
    "medallion_run_with_rejects": LAYERS_WITH_REJECTS_SQL,
    "medallion_incremental_run": GOLD_OF_ACCEPTED_LOADS_SQL,
    "gdpr_purge_history": PURGED_VERSIONS_SQL,
    "silver_rejected_sales": REJECTED_SALES_SQL,
    "monthly_sales_report": MONTHLY_REPORT_SQL,
    "quality_results_history": DAILY_QUALITY_HISTORY_SQL,
    "erasure_retention_check": RETAINED_VERSIONS_SQL,
    "normalize_sale_date": NORMALIZED_SALE_DATES_SQL,
    "valid_rows_before_dedup": VALID_ROWS_SQL,
    "undecided_rows": UNDECIDED_ROWS_SQL,
    "silver_quarantine": QUARANTINE_ROWS_SQL,
    "stream_quarantine_sink": QUARANTINE_ROWS_SQL,
    "silver_refine_clean": SILVER_CLEAN_SQL,
    "silver_rebuild_from_bronze_version": SILVER_CLEAN_SQL,
    "stream_silver_first_arrival": FIRST_DELIVERY_PER_SALE_SQL,
    "incremental_silver_upsert": LATEST_DELIVERY_PER_SALE_SQL,
    "dropped_duplicate_rows": DROPPED_DUPLICATES_SQL,
    "table_overwrite_versions": BOTH_BRONZE_VERSIONS_SQL,
    "schema_evolution_writes": LATEST_EXTRACT_SQL,
    "bronze_append_daily_loads": DAILY_APPEND_VERSIONS_SQL,
    "read_as_of_time": SILVER_AFTER_BOTH_ERASURES_SQL,
    "version_diff": ERASED_ROWS_DIFF_SQL,
    "gold_refresh_after_corrections": GOLD_AFTER_CORRECTIONS_SQL,
    "gdpr_erase_all_layers": ERASURE_LOSSES_SQL,
    "erasure_audit_report": ERASURE_AUDIT_SQL,
    "check_not_null_silver": NOT_NULL_ON_SILVER_SQL,
    "check_unique_bronze": UNIQUE_ON_FEED_SQL,
    "check_between_silver": RANGES_ON_SILVER_SQL,
    "check_in_set_silver": ALLOWED_VALUES_ON_SILVER_SQL,
    "validate_suite_bronze": CONTRACT_ON_FEED_SQL,
    "validate_suite_extended": EXTENDED_ON_SILVER_SQL,
    "silver_quality_gate": CONTRACT_ON_SILVER_SQL,
    "quality_gate_verdict": CONTRACT_VERDICT_SQL,
    "stream_restart_exactly_once": ROWS_PER_BATCH_SQL,
    "unexpected_value_summary": TOP_OFFENDING_VALUES_SQL,
    "medallion_daily_run": LAYER_SUMMARY_SQL,
    "medallion_restart_after_stop": LAYER_SUMMARY_SQL,
    "quality_report_per_partition": PARTITION_QUALITY_ROLLUP_SQL,
    "stream_quality_per_load_day": DAILY_LOAD_QUALITY_SQL,
    "quality_report_per_run": RUN_QUALITY_ROLLUP_SQL,
    "medallion_rerun_idempotent": RERUN_VERSIONS_SQL,
    "duplicate_sale_id_report": DUPLICATE_SALE_IDS_SQL,
    "quarantine_reason_breakdown": QUARANTINE_REASONS_SQL,
    "row_accounting_reconciliation": ROW_ACCOUNTING_SQL,
    "late_arrival_profile": LATE_ARRIVAL_SQL,
    "gold_daily_store_sales": GOLD_DAILY_STORE_SALES_SQL,
    "date_range_pruned_scan": WEEK_OF_SILVER_SQL,
    "gold_for_date_range": GOLD_FOR_WEEK_SQL,
    "gold_totals_reconciliation": GOLD_TOTALS_SQL,
    "bronze_load_sale_records": BRONZE_ROWS_SQL,
    "stream_bronze_ingest": BRONZE_ROWS_SQL,
    "gdpr_erase_requested_customers": ERASED_SILVER_SQL,
    "stream_erasure_requests": ERASED_SILVER_SQL,
    "gold_after_erasure": GOLD_AFTER_ERASURE_SQL,
    "delete_where_customer": SILVER_WITHOUT_SUBJECT_SQL,
    "read_version": SILVER_WITHOUT_SUBJECT_SQL,
    "restore_version": SILVER_WITHOUT_SUBJECT_SQL,
    "update_where_pseudonymize": PSEUDONYMIZED_SILVER_SQL,
    "erasure_subjects": ERASURE_SUBJECTS_SQL,
    "partitioned_overwrite_by_date": PARTITION_ROWS_AFTER_DECEMBER_OVERWRITE_SQL,
    "merge_source_key_check": MERGE_KEY_CHECK_SQL,
    "merge_upsert_latest_corrections": MERGED_LATEST_UPSERTS_SQL,
    "apply_change_feed": APPLIED_CHANGE_FEED_SQL,
    "stream_apply_corrections": APPLIED_CHANGE_FEED_SQL,
}
