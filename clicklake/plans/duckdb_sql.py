"""Reference SQL for DuckDB, stating what the composed jobs return.

The jobs write to the lake and the warehouse; these statements give the rows the jobs report or the
warehouse table they leave behind, computed directly from the input tables (views under their names).
"""

from clicklake.operators.duckdb_sql import SILVER_CTE

_DAY = "CAST(year || '-' || month || '-' || day AS DATE)"

# Landed lines parsed into event rows the way the fixed-schema JSON reader does: blank lines give no
# row, arrays of objects one row per object, any other non-object line one all-NULL row.
PARSED_LINES_CTE = r"""
WITH kinds AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '[ \t\n\r\f\v]*') THEN 'blank'
      WHEN ltrim(line) LIKE '[%' AND json_valid(line) AND json_type(line) = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(line, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
        THEN 'array'
      WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'object'
      ELSE 'broken'
    END AS kind
  FROM landed_lines
),
objs AS (
  SELECT year, month, day, file_name, line_no, line AS obj FROM kinds WHERE kind = 'object'
  UNION ALL
  SELECT year, month, day, file_name, line_no, unnest(json_extract(line, '$[*]')) AS obj FROM kinds WHERE kind = 'array'
  UNION ALL
  SELECT year, month, day, file_name, line_no, NULL AS obj FROM kinds WHERE kind = 'broken'
),
parsed AS (
  SELECT
    json_extract_string(obj, '$.event_id') AS event_id,
    json_extract_string(obj, '$.user_id') AS user_id,
    json_extract_string(obj, '$.event_type') AS event_type,
    json_extract_string(obj, '$.timestamp') AS "timestamp",
    json_extract_string(obj, '$.product_id') AS product_id,
    json_extract_string(obj, '$.category') AS category,
    CASE
      WHEN json_type(obj, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(obj, '$.price') AS DOUBLE)
      WHEN json_type(obj, '$.price') = 'VARCHAR' AND json_extract_string(obj, '$.price') = 'NaN' THEN CAST('NaN' AS DOUBLE)
    END AS price,
    json_extract_string(obj, '$.device') AS device,
    json_extract_string(obj, '$.ip_address') AS ip_address,
    year, month, day, file_name, CAST(line_no AS INTEGER) AS line_no
  FROM objs
)
"""

INGEST_LANDED_EVENTS = PARSED_LINES_CTE + """
SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address,
       year, month, day, file_name, line_no
FROM parsed
"""

RETENTION_REPORT = PARSED_LINES_CTE + """
, lines AS (SELECT year, month, day, count(*) AS bronze_count FROM landed_lines GROUP BY ALL),
s AS (SELECT year, month, day, count(*) AS silver_count FROM parsed
      WHERE event_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT year, month, day, CAST(bronze_count AS BIGINT) AS bronze_count,
       CAST(coalesce(silver_count, 0) AS BIGINT) AS silver_count,
       100.0 * coalesce(silver_count, 0) / bronze_count AS match_pct,
       CASE WHEN coalesce(silver_count, 0) = 0 THEN 'silver_empty'
            WHEN 100.0 * silver_count / bronze_count < 95 THEN 'below_threshold' ELSE 'ok' END AS status
FROM lines LEFT JOIN s USING (year, month, day)
"""

LANDED_LINE_QUALITY = PARSED_LINES_CTE + """
, per_line AS (
  SELECT year, month, day, kind,
         CASE WHEN kind = 'blank' THEN 0 WHEN kind = 'array' THEN json_array_length(line) ELSE 1 END AS n
  FROM kinds
)
SELECT year, month, day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE kind = 'array') AS BIGINT) AS array_lines,
       CAST(count(*) FILTER (WHERE kind = 'object') AS BIGINT) AS object_lines,
       CAST(count(*) FILTER (WHERE kind = 'broken') AS BIGINT) AS broken_lines,
       CAST(sum(n) AS BIGINT) AS parsed_rows
FROM per_line GROUP BY year, month, day
"""

DAILY_RUN = PARSED_LINES_CTE + f"""
, lines AS (SELECT year, month, day, count(*) AS bronze_count FROM landed_lines GROUP BY ALL),
s AS (SELECT year, month, day, count(*) AS silver_count FROM parsed
      WHERE event_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT {_DAY} AS run_date, CAST(bronze_count AS BIGINT) AS bronze_count,
         CAST(coalesce(silver_count, 0) AS BIGINT) AS silver_count,
         100.0 * coalesce(silver_count, 0) / bronze_count AS match_pct,
         CASE WHEN coalesce(silver_count, 0) = 0 THEN 'silver_empty'
              WHEN 100.0 * silver_count / bronze_count < 95 THEN 'below_threshold' ELSE 'ok' END AS status
  FROM lines LEFT JOIN s USING (year, month, day)
)
SELECT run_date, bronze_count, silver_count, match_pct, status, status = 'ok' AS published FROM r
"""

RESOLVE_RUN_DATES = f"""
WITH g AS (
  SELECT run_date, count(*) AS requests, timezone('UTC', max(requested_at)) AS last_requested_at,
         first(trigger ORDER BY requested_at DESC, request_id DESC) AS last_trigger
  FROM run_requests GROUP BY run_date
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(run_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                      AND strftime(try_strptime(run_date, '%Y-%m-%d'), '%Y-%m-%d') = run_date
                 THEN CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) END AS run_day
  FROM g
),
landed AS (SELECT DISTINCT {_DAY} AS run_day FROM web_events)
SELECT run_date, run_day, CAST(requests AS BIGINT) AS requests, last_requested_at, last_trigger,
       CASE WHEN run_day IS NULL THEN 'invalid'
            WHEN run_day NOT IN (SELECT run_day FROM landed) THEN 'no_data' ELSE 'ready' END AS status
FROM v
"""

BACKFILL_REQUESTED_RUNS = f"""
WITH v AS (
  SELECT DISTINCT CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) AS run_date
  FROM run_requests
  WHERE regexp_full_match(run_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    AND strftime(try_strptime(run_date, '%Y-%m-%d'), '%Y-%m-%d') = run_date
),
c AS (
  SELECT {_DAY} AS run_date, count(*) AS landed_rows,
         count(*) FILTER (WHERE event_id IS NOT NULL AND user_id IS NOT NULL) AS silver_rows
  FROM web_events GROUP BY 1
)
SELECT run_date, CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows,
       CASE WHEN coalesce(landed_rows, 0) = 0 THEN 'no_data'
            WHEN coalesce(silver_rows, 0) = 0 THEN 'silver_empty' ELSE 'ok' END AS status
FROM v LEFT JOIN c USING (run_date)
"""

# Candidate warehouse rows per mart: event date equal to the landing day.
_CANDIDATES = SILVER_CTE + """
, dau_c AS (
  SELECT landing AS date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
  FROM silver WHERE date = landing GROUP BY landing
),
sales_c AS (
  SELECT landing AS date, product_id, category, count(*) AS units_sold, sum(price) AS revenue
  FROM silver WHERE date = landing AND event_type = 'purchase' GROUP BY landing, product_id, category
),
funnel_c AS (
  SELECT landing AS date, device,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds_to_cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM silver WHERE date = landing GROUP BY landing, device
),
requested AS (SELECT DISTINCT CAST(year || '-' || month || '-' || day AS DATE) AS d FROM web_events)
"""

REPLACE_ACTIVITY_DATES = _CANDIDATES + """
, bad AS (SELECT date FROM dau_c WHERE unique_users > 2147483647 OR total_events > 2147483647),
replaced AS (SELECT d FROM requested WHERE d NOT IN (SELECT date FROM bad))
SELECT date, unique_users, total_events FROM published_activity WHERE date NOT IN (SELECT d FROM replaced)
UNION ALL
SELECT date, CAST(unique_users AS INTEGER), CAST(total_events AS INTEGER) FROM dau_c
WHERE date IN (SELECT d FROM replaced)
"""

REPLACE_SALES_DATES = _CANDIDATES + """
, bad AS (
  SELECT date FROM sales_c GROUP BY date, product_id HAVING count(*) > 1
  UNION SELECT date FROM sales_c WHERE length(product_id) > 50 OR length(category) > 50 OR units_sold > 2147483647
),
replaced AS (SELECT d FROM requested WHERE d NOT IN (SELECT date FROM bad))
SELECT date, product_id, category, units_sold, revenue FROM published_sales WHERE date NOT IN (SELECT d FROM replaced)
UNION ALL
SELECT date, product_id, category, CAST(units_sold AS INTEGER), CAST(revenue AS DOUBLE) FROM sales_c
WHERE date IN (SELECT d FROM replaced)
"""

REPLACE_FUNNEL_DATES = _CANDIDATES + """
, bad AS (
  SELECT date FROM funnel_c
  WHERE device IS NULL OR length(device) > 20 OR page_views > 2147483647 OR clicks > 2147483647
     OR adds_to_cart > 2147483647 OR purchases > 2147483647
),
replaced AS (SELECT d FROM requested WHERE d NOT IN (SELECT date FROM bad))
SELECT date, device, page_views, clicks, adds_to_cart, purchases, conversion_rate
FROM published_funnel WHERE date NOT IN (SELECT d FROM replaced)
UNION ALL
SELECT date, device, CAST(page_views AS INTEGER), CAST(clicks AS INTEGER), CAST(adds_to_cart AS INTEGER),
       CAST(purchases AS INTEGER), CASE WHEN page_views > 0 THEN purchases * 1.0 / page_views ELSE 0.0 END
FROM funnel_c WHERE date IN (SELECT d FROM replaced)
"""

PUBLISH_MARTS = _CANDIDATES + """
, mart_rows AS (
  SELECT 'daily_active_users' AS table_name, landing AS run_date, date = landing AS cand
  FROM (SELECT DISTINCT landing, date FROM silver)
  UNION ALL
  SELECT 'product_sales', landing, date = landing
  FROM (SELECT DISTINCT landing, date, product_id, category FROM silver WHERE event_type = 'purchase')
  UNION ALL
  SELECT 'funnel_metrics', landing, date = landing
  FROM (SELECT DISTINCT landing, date, device FROM silver)
),
counts AS (
  SELECT table_name, run_date, count(*) FILTER (WHERE coalesce(cand, false)) AS n,
         count(*) FILTER (WHERE NOT coalesce(cand, false)) AS held
  FROM mart_rows GROUP BY ALL
),
bad AS (
  SELECT 'daily_active_users' AS table_name, date AS run_date FROM dau_c
  WHERE unique_users > 2147483647 OR total_events > 2147483647
  UNION SELECT 'product_sales', date FROM sales_c GROUP BY date, product_id HAVING count(*) > 1
  UNION SELECT 'product_sales', date FROM sales_c
  WHERE length(product_id) > 50 OR length(category) > 50 OR units_sold > 2147483647
  UNION SELECT 'funnel_metrics', date FROM funnel_c
  WHERE device IS NULL OR length(device) > 20 OR page_views > 2147483647 OR clicks > 2147483647
     OR adds_to_cart > 2147483647 OR purchases > 2147483647
),
grid AS (
  SELECT t.table_name, r.d AS run_date
  FROM (VALUES ('daily_active_users'), ('product_sales'), ('funnel_metrics')) AS t(table_name), requested r
)
SELECT g.table_name, g.run_date, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, CAST(coalesce(c.held, 0) AS BIGINT) AS held_back,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'skipped'
            WHEN EXISTS (SELECT 1 FROM bad b WHERE b.table_name = g.table_name AND b.run_date = g.run_date) THEN 'rejected'
            ELSE 'loaded' END AS status
FROM grid g LEFT JOIN counts c ON c.table_name = g.table_name AND c.run_date = g.run_date
"""

BUILD_DAILY_MARTS = SILVER_CTE + """
, days AS (SELECT DISTINCT year, month, day FROM silver),
m AS (
  SELECT 'daily_active_users' AS mart, year, month, day, count(*) AS n
  FROM (SELECT DISTINCT year, month, day, date FROM silver) GROUP BY ALL
  UNION ALL
  SELECT 'product_sales', year, month, day, count(*)
  FROM (SELECT DISTINCT year, month, day, date, product_id, category FROM silver WHERE event_type = 'purchase') GROUP BY ALL
  UNION ALL
  SELECT 'funnel_metrics', year, month, day, count(*)
  FROM (SELECT DISTINCT year, month, day, date, device FROM silver) GROUP BY ALL
),
grid AS (
  SELECT t.mart, d.year, d.month, d.day
  FROM (VALUES ('daily_active_users'), ('product_sales'), ('funnel_metrics')) AS t(mart), days d
)
SELECT g.mart, g.year, g.month, g.day, CAST(coalesce(m.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN m USING (mart, year, month, day)
"""

MART_INVARIANTS_CHECK = SILVER_CTE + """
, base AS (
  SELECT year, month, day, count(*) AS silver_rows, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_rows,
         sum(price) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM silver GROUP BY ALL
)
SELECT year, month, day, CAST(silver_rows AS BIGINT) AS silver_rows, CAST(silver_rows AS BIGINT) AS dau_events,
       CAST(purchase_rows AS BIGINT) AS purchase_rows, CAST(purchase_rows AS BIGINT) AS units_sold,
       CAST(purchase_rows AS BIGINT) AS funnel_purchases,
       CAST(coalesce(revenue, 0.0) AS DOUBLE) AS revenue, CAST(coalesce(revenue, 0.0) AS DOUBLE) AS category_revenue,
       true AS ok
FROM base
"""

MART_CONSTRAINT_VIOLATIONS = SILVER_CTE + """
, dau AS (
  SELECT year, month, day, date, landing, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
  FROM silver GROUP BY year, month, day, date, landing
),
ps AS (
  SELECT year, month, day, date, landing, product_id, category, count(*) AS units_sold, sum(price) AS revenue
  FROM silver WHERE event_type = 'purchase' GROUP BY year, month, day, date, landing, product_id, category
),
fm AS (
  SELECT year, month, day, date, landing, device,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds_to_cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, 0.0 AS conversion_rate
  FROM silver GROUP BY year, month, day, date, landing, device
),
dk AS (SELECT count(*) AS n FROM dau GROUP BY date),
pk AS (SELECT count(*) AS n FROM ps GROUP BY date, product_id),
fk AS (SELECT count(*) AS n FROM fm GROUP BY date, device)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'daily_active_users' AS table_name, 'not_null' AS rule, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS violations FROM dau
  UNION ALL SELECT 'daily_active_users', 'not_null', 'unique_users', count(*) FILTER (WHERE unique_users IS NULL) FROM dau
  UNION ALL SELECT 'daily_active_users', 'not_null', 'total_events', count(*) FILTER (WHERE total_events IS NULL) FROM dau
  UNION ALL SELECT 'daily_active_users', 'int32', 'unique_users', count(*) FILTER (WHERE unique_users > 2147483647) FROM dau
  UNION ALL SELECT 'daily_active_users', 'int32', 'total_events', count(*) FILTER (WHERE total_events > 2147483647) FROM dau
  UNION ALL SELECT 'daily_active_users', 'run_date', 'date', count(*) FILTER (WHERE date IS NULL OR date <> landing) FROM dau
  UNION ALL SELECT 'daily_active_users', 'unique_key', 'date', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM dk
  UNION ALL SELECT 'product_sales', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM ps
  UNION ALL SELECT 'product_sales', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM ps
  UNION ALL SELECT 'product_sales', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM ps
  UNION ALL SELECT 'product_sales', 'not_null', 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM ps
  UNION ALL SELECT 'product_sales', 'not_null', 'revenue', count(*) FILTER (WHERE revenue IS NULL) FROM ps
  UNION ALL SELECT 'product_sales', 'max_length', 'product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM ps
  UNION ALL SELECT 'product_sales', 'max_length', 'category', count(*) FILTER (WHERE length(category) > 50) FROM ps
  UNION ALL SELECT 'product_sales', 'int32', 'units_sold', count(*) FILTER (WHERE units_sold > 2147483647) FROM ps
  UNION ALL SELECT 'product_sales', 'run_date', 'date', count(*) FILTER (WHERE date IS NULL OR date <> landing) FROM ps
  UNION ALL SELECT 'product_sales', 'unique_key', 'date,product_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM pk
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'device', count(*) FILTER (WHERE device IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'page_views', count(*) FILTER (WHERE page_views IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'clicks', count(*) FILTER (WHERE clicks IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'adds_to_cart', count(*) FILTER (WHERE adds_to_cart IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'purchases', count(*) FILTER (WHERE purchases IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'not_null', 'conversion_rate', count(*) FILTER (WHERE conversion_rate IS NULL) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'max_length', 'device', count(*) FILTER (WHERE length(device) > 20) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'int32', 'page_views', count(*) FILTER (WHERE page_views > 2147483647) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'int32', 'clicks', count(*) FILTER (WHERE clicks > 2147483647) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'int32', 'adds_to_cart', count(*) FILTER (WHERE adds_to_cart > 2147483647) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'int32', 'purchases', count(*) FILTER (WHERE purchases > 2147483647) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'run_date', 'date', count(*) FILTER (WHERE date IS NULL OR date <> landing) FROM fm
  UNION ALL SELECT 'funnel_metrics', 'unique_key', 'date,device', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM fk
)
"""
