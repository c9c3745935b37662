"""Reference SQL for DuckDB, stating what each operator-backed query returns.

Tests run these over the same Parquet tables (registered as views under their table names) and
compare the results with the Spark queries. They are independent restatements, not the
implementation: DuckDB parses the event time with its own functions.
"""

# Accepted event-time text (same rule as the Spark parser), as an RE2 pattern.
_TIME_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"

# Silver rows: web_events with both ids, the event time parsed to a naive UTC timestamp, defaults
# filled, the hour, session id and the UTC date added.
SILVER_CTE = f"""
WITH parts AS (
  SELECT *,
    regexp_full_match(coalesce("timestamp", ''), '{_TIME_RE}') AS ok,
    regexp_extract("timestamp", '{_TIME_RE}', 1) AS p_d,
    regexp_extract("timestamp", '{_TIME_RE}', 2) AS p_hm,
    regexp_extract("timestamp", '{_TIME_RE}', 3) AS p_s,
    regexp_extract("timestamp", '{_TIME_RE}', 4) AS p_z
  FROM web_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL
),
typed AS (
  SELECT *,
    CASE WHEN ok THEN
      TRY_CAST(p_d || ' ' || CASE WHEN p_hm = '' THEN '00:00' ELSE p_hm END
               || CASE WHEN p_s = '' THEN ':00' ELSE p_s END AS TIMESTAMP)
      - CASE WHEN p_z IN ('', 'Z') THEN to_minutes(0)
             ELSE to_minutes((CASE WHEN left(p_z, 1) = '+' THEN 1 ELSE -1 END)
                             * (CAST(substr(p_z, 2, 2) AS INTEGER) * 60 + CAST(substr(p_z, 5, 2) AS INTEGER)))
        END
    END AS ts
  FROM parts
),
silver AS (
  SELECT event_id, user_id, event_type, ts AS "timestamp",
    coalesce(product_id, 'unknown') AS product_id,
    coalesce(category, 'unknown') AS category,
    CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
    device, ip_address,
    CAST(hour(ts) AS INTEGER) AS hour,
    sha256(concat_ws('-', user_id, ip_address, strftime(CAST(ts AS DATE), '%Y-%m-%d'))) AS session_id,
    year, month, day,
    CAST(ts AS DATE) AS date,
    CAST(year || '-' || month || '-' || day AS DATE) AS landing
  FROM typed
)
"""

CLEAN_EVENTS = SILVER_CTE + """
SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address,
       hour, session_id, year, month, day
FROM silver
"""

LAND_RAW_EVENTS = """
SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address,
       year, month, day
FROM web_events
"""

DAILY_ACTIVE_USERS = SILVER_CTE + """
SELECT year, month, day, date, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) AS BIGINT) AS total_events
FROM silver GROUP BY year, month, day, date
"""

PRODUCT_SALES = SILVER_CTE + """
SELECT year, month, day, date, product_id, category, CAST(count(*) AS BIGINT) AS units_sold,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM silver WHERE event_type = 'purchase'
GROUP BY year, month, day, date, product_id, category
"""

_FUNNEL_COUNTS = """
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS adds_to_cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'page_view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase') * 1.0
                 / count(*) FILTER (WHERE event_type = 'page_view')
            ELSE 0.0 END AS conversion_rate
"""

FUNNEL_METRICS = SILVER_CTE + f"""
SELECT year, month, day, date, device, {_FUNNEL_COUNTS}
FROM silver GROUP BY year, month, day, date, device
"""

APPROX_DAILY_ACTIVE_USERS = SILVER_CTE + """
SELECT year, month, day, date, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users_est,
       CAST(count(*) AS BIGINT) AS total_events
FROM silver GROUP BY year, month, day, date
"""

RESTATE_ACTIVITY_BY_EVENT_DATE = SILVER_CTE + """
SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE landing > date) AS BIGINT) AS late_events
FROM silver WHERE date IS NOT NULL GROUP BY date
"""

RESTATE_SALES_BY_EVENT_DATE = SILVER_CTE + """
SELECT date, product_id, category, CAST(count(*) AS BIGINT) AS units_sold,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM silver WHERE event_type = 'purchase' AND date IS NOT NULL
GROUP BY date, product_id, category
"""

RESTATE_FUNNEL_BY_EVENT_DATE = SILVER_CTE + f"""
SELECT date, device, {_FUNNEL_COUNTS}
FROM silver WHERE date IS NOT NULL GROUP BY date, device
"""

DAILY_SALES_BY_CATEGORY = SILVER_CTE + """
SELECT date, category, CAST(count(*) AS BIGINT) AS units_sold, CAST(sum(price) AS DOUBLE) AS revenue
FROM silver WHERE event_type = 'purchase' GROUP BY date, category
"""

HOURLY_ACTIVITY = SILVER_CTE + """
SELECT date, hour, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM silver GROUP BY date, hour
"""

DAILY_SESSIONS = SILVER_CTE + """
SELECT year, month, day, date, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS events,
       count(*) * 1.0 / count(DISTINCT session_id) AS events_per_session
FROM silver GROUP BY year, month, day, date
"""

APPROX_DAILY_SESSIONS = SILVER_CTE + """
SELECT date, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions_est, CAST(count(*) AS BIGINT) AS events
FROM silver GROUP BY date
"""

OFF_DAY_EVENTS = SILVER_CTE + """
SELECT year, month, day, date,
       CASE WHEN date IS NULL THEN 'no_date' WHEN date < landing THEN 'late' ELSE 'early' END AS kind,
       CAST(landing - date AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS events
FROM silver WHERE date IS NULL OR date <> landing
GROUP BY year, month, day, date, landing
"""

PRODUCT_CATEGORY_CONFLICTS = SILVER_CTE + """
SELECT date, product_id, list_sort(list(DISTINCT category)) AS categories, CAST(count(*) AS BIGINT) AS purchases
FROM silver WHERE event_type = 'purchase' AND date IS NOT NULL
GROUP BY date, product_id HAVING count(DISTINCT category) > 1
"""

SILVER_ROW_COUNTS = """
SELECT year, month, day, CAST(count(*) AS BIGINT) AS silver_count
FROM web_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY year, month, day
"""

RAW_LINE_COUNTS = """
SELECT year, month, day, CAST(count(*) AS BIGINT) AS bronze_count FROM landed_lines GROUP BY year, month, day
"""

DROPPED_EVENT_ROWS = """
SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address,
       year, month, day,
       CASE WHEN event_id IS NULL AND user_id IS NULL THEN 'missing_both'
            WHEN event_id IS NULL THEN 'missing_event_id' ELSE 'missing_user_id' END AS reason
FROM web_events WHERE event_id IS NULL OR user_id IS NULL
"""

DUPLICATE_EVENT_IDS = """
WITH s AS (SELECT * FROM web_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL),
payloads AS (
  SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address,
         year, month, day, count(*) AS n
  FROM s GROUP BY ALL
)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS payloads,
       CAST(count(DISTINCT (year, month, day)) AS BIGINT) AS landing_days
FROM payloads GROUP BY event_id HAVING sum(n) > 1
"""

EVENT_TYPE_MIX = """
WITH s AS (SELECT * FROM web_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL),
t AS (SELECT year, month, day, event_type, count(*) AS events FROM s GROUP BY ALL),
d AS (SELECT year, month, day, count(*) AS n FROM s GROUP BY ALL)
SELECT t.year, t.month, t.day, t.event_type, CAST(t.events AS BIGINT) AS events,
       t.events * 100.0 / d.n AS share_pct,
       coalesce(t.event_type IN ('page_view', 'click', 'add_to_cart', 'purchase'), false) AS known
FROM t JOIN d USING (year, month, day)
"""

EMPTY_INPUT_CHECK = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM (SELECT CAST(year || '-' || month || '-' || day AS DATE) AS d FROM web_events)
),
f AS (
  SELECT CAST(year || '-' || month || '-' || day AS DATE) AS run_date,
         count(*) AS n,
         count(*) FILTER (WHERE event_id IS NOT NULL AND user_id IS NOT NULL) AS s,
         count(*) FILTER (WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type = 'purchase') AS p
  FROM web_events GROUP BY 1
)
SELECT run_date, coalesce(n, 0) > 0 AS has_bronze, coalesce(s, 0) > 0 AS has_silver,
       coalesce(p, 0) > 0 AS has_purchases
FROM days LEFT JOIN f USING (run_date)
"""

# ----- reports over the warehouse tables ------------------------------------------------------------
KPI_SUMMARY = """
WITH f AS (SELECT date, sum(purchases) AS p, sum(page_views) AS v FROM published_funnel GROUP BY date),
s AS (SELECT date, sum(revenue) AS r FROM published_sales GROUP BY date)
SELECT a.date, CAST(a.unique_users AS BIGINT) AS unique_users, CAST(a.total_events AS BIGINT) AS total_events,
       CAST(coalesce(f.p, 0) AS BIGINT) AS total_purchases, CAST(coalesce(f.v, 0) AS BIGINT) AS total_page_views,
       CAST(coalesce(s.r, 0.0) AS DOUBLE) AS total_revenue,
       CASE WHEN coalesce(f.v, 0) > 0 THEN 100.0 * f.p / f.v ELSE 0.0 END AS conversion_pct
FROM published_activity a LEFT JOIN f USING (date) LEFT JOIN s USING (date)
"""

FUNNEL_STAGES = """
WITH t AS (
  SELECT date, sum(page_views) AS pv, sum(clicks) AS c, sum(adds_to_cart) AS a, sum(purchases) AS p
  FROM published_funnel GROUP BY date
),
s AS (
  SELECT date, 1 AS stage_order, 'Page Views' AS stage, pv AS events, pv FROM t
  UNION ALL SELECT date, 2, 'Clicks', c, pv FROM t
  UNION ALL SELECT date, 3, 'Add to Cart', a, pv FROM t
  UNION ALL SELECT date, 4, 'Purchases', p, pv FROM t
)
SELECT date, CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(events AS BIGINT) AS events,
       CASE WHEN pv > 0 THEN 100.0 * events / pv ELSE 0.0 END AS pct_of_initial
FROM s
"""

DEVICE_SHARE = """
SELECT date, device, CAST(page_views AS BIGINT) AS page_views,
       CASE WHEN sum(page_views) OVER (PARTITION BY date) > 0
            THEN 100.0 * page_views / sum(page_views) OVER (PARTITION BY date) ELSE 0.0 END AS share_pct
FROM published_funnel
"""

CATEGORY_REVENUE = """
SELECT date, category, sum(revenue) AS revenue FROM published_sales GROUP BY date, category
ORDER BY date, revenue, category
"""

AVAILABLE_DATES = """
SELECT DISTINCT date, date = (SELECT max(date) FROM published_activity) AS is_default
FROM published_activity ORDER BY date DESC
"""

TOP_PRODUCTS = """
SELECT date, CAST(rank AS INTEGER) AS rank, product_id, category, units_sold, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY revenue DESC, product_id, category) AS rank
  FROM published_sales
) WHERE rank <= 10
"""

ACTIVITY_TREND = """
SELECT date, metric, value FROM (
  SELECT date, 'unique_users' AS metric, CAST(unique_users AS BIGINT) AS value FROM published_activity
  UNION ALL
  SELECT date, 'total_events', CAST(total_events AS BIGINT) FROM published_activity
) ORDER BY date, metric
"""

ACTIVITY_PREVIEW = """
SELECT date, unique_users, total_events FROM published_activity ORDER BY date LIMIT 5
"""

TABLE_COUNTS = """
SELECT 'daily_active_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM published_activity
UNION ALL SELECT 'product_sales', CAST(count(*) AS BIGINT) FROM published_sales
UNION ALL SELECT 'funnel_metrics', CAST(count(*) AS BIGINT) FROM published_funnel
"""

KPI_DAY_OVER_DAY = """
WITH t AS (
  SELECT a.date, CAST(a.unique_users AS BIGINT) AS unique_users, CAST(a.total_events AS BIGINT) AS total_events,
         CAST(coalesce(s.r, 0.0) AS DOUBLE) AS total_revenue, CAST(coalesce(f.p, 0) AS BIGINT) AS total_purchases
  FROM published_activity a
  LEFT JOIN (SELECT date, sum(revenue) AS r FROM published_sales GROUP BY date) s USING (date)
  LEFT JOIN (SELECT date, sum(purchases) AS p FROM published_funnel GROUP BY date) f USING (date)
)
SELECT t.date, t.unique_users, t.total_events, t.total_revenue, t.total_purchases,
  CASE WHEN y.unique_users <> 0 THEN 100.0 * (t.unique_users - y.unique_users) / y.unique_users END AS unique_users_change_pct,
  CASE WHEN y.total_events <> 0 THEN 100.0 * (t.total_events - y.total_events) / y.total_events END AS total_events_change_pct,
  CASE WHEN y.total_revenue <> 0 THEN 100.0 * (t.total_revenue - y.total_revenue) / y.total_revenue END AS total_revenue_change_pct,
  CASE WHEN y.total_purchases <> 0 THEN 100.0 * (t.total_purchases - y.total_purchases) / y.total_purchases END AS total_purchases_change_pct
FROM t LEFT JOIN t AS y ON y.date = t.date - INTERVAL 1 DAY
"""

WAREHOUSE_RECONCILIATION = SILVER_CTE + """
, rebuilt AS (
  SELECT date, count(DISTINCT user_id) AS new_users, count(*) AS new_events
  FROM silver WHERE date = landing GROUP BY date
)
SELECT coalesce(w.date, r.date) AS date,
       CAST(w.unique_users AS BIGINT) AS wh_users, CAST(w.total_events AS BIGINT) AS wh_events,
       CAST(r.new_users AS BIGINT) AS new_users, CAST(r.new_events AS BIGINT) AS new_events,
       CASE WHEN r.date IS NULL THEN 'only_warehouse' WHEN w.date IS NULL THEN 'only_rebuilt'
            WHEN w.unique_users = r.new_users AND w.total_events = r.new_events THEN 'match'
            ELSE 'differs' END AS status
FROM published_activity w FULL OUTER JOIN rebuilt r ON w.date = r.date
"""

SESSION_CONVERSION = SILVER_CTE + """
, s AS (
  SELECT year, month, day, date, session_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM silver GROUP BY year, month, day, date, session_id
)
SELECT year, month, day, date, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(bought) AS BIGINT) AS purchasing_sessions,
       100.0 * sum(bought) / count(*) AS session_conversion_pct
FROM s GROUP BY year, month, day, date
"""

TOP_ACTIVE_USERS = SILVER_CTE + """
, u AS (
  SELECT year, month, day, user_id, count(*) AS events, count(DISTINCT ip_address) AS addresses
  FROM silver GROUP BY year, month, day, user_id
),
d AS (SELECT year, month, day, count(*) AS n FROM silver GROUP BY year, month, day),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month, day ORDER BY events DESC, user_id) AS rank FROM u)
SELECT r.year, r.month, r.day, CAST(rank AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events,
       100.0 * events / d.n AS share_pct, CAST(addresses AS BIGINT) AS addresses
FROM r JOIN d USING (year, month, day) WHERE rank <= 10
"""

REPEAT_BUYERS = SILVER_CTE + """
, bought AS (
  SELECT user_id, date, count(*) AS purchases FROM silver
  WHERE event_type = 'purchase' AND date IS NOT NULL GROUP BY user_id, date
),
firsts AS (SELECT user_id, min(date) AS first_date FROM bought GROUP BY user_id)
SELECT date, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE first_date < date) AS BIGINT) AS repeat_buyers,
       CAST(sum(purchases) AS BIGINT) AS purchases,
       100.0 * count(*) FILTER (WHERE first_date < date) / count(*) AS repeat_pct
FROM bought JOIN firsts USING (user_id) GROUP BY date
"""

CATEGORY_SHARE_BY_DEVICE = SILVER_CTE + """
, c AS (
  SELECT date, device, category, count(*) AS units_sold, sum(price) AS revenue
  FROM silver WHERE event_type = 'purchase' GROUP BY date, device, category
)
SELECT date, device, category, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY date, device) <> 0
            THEN 100.0 * revenue / sum(revenue) OVER (PARTITION BY date, device) ELSE 0.0 END AS share_pct
FROM c
"""

USER_VISITS = SILVER_CTE + """
, gaps AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts
  FROM silver WHERE "timestamp" IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS DOUBLE) AS revenue
FROM numbered GROUP BY user_id, visit
"""

ABANDONED_CARTS = SILVER_CTE + """
, still_open AS (
  SELECT * FROM silver a
  WHERE event_type = 'add_to_cart' AND "timestamp" IS NOT NULL AND product_id <> 'unknown' AND NOT EXISTS (
    SELECT 1 FROM silver p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
      AND p.product_id = a.product_id AND p."timestamp" >= a."timestamp")
)
SELECT user_id, product_id, max("timestamp") AS last_added_at, CAST(count(*) AS BIGINT) AS adds,
       arg_max(price, ("timestamp", price)) AS price
FROM still_open GROUP BY user_id, product_id
"""

CART_REMINDERS = SILVER_CTE + """
, timed AS (SELECT * FROM silver WHERE "timestamp" IS NOT NULL AND product_id <> 'unknown')
SELECT DISTINCT user_id, product_id, "timestamp" AS added_at FROM timed a
WHERE event_type = 'add_to_cart' AND "timestamp" < (SELECT max("timestamp") FROM timed) - INTERVAL 5 DAY AND NOT EXISTS (
  SELECT 1 FROM timed p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id AND p.product_id = a.product_id
    AND p."timestamp" BETWEEN a."timestamp" AND a."timestamp" + INTERVAL 24 HOUR)
"""

COHORT_RETENTION = SILVER_CTE + """
, firsts AS (SELECT user_id, min(date) AS cohort_date FROM silver WHERE date IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date)
SELECT cohort_date, CAST(date - cohort_date AS INTEGER) AS days_since, CAST(any_value(cohort_users) AS BIGINT) AS cohort_users,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       100.0 * count(DISTINCT user_id) / any_value(cohort_users) AS retention_pct
FROM silver JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
WHERE date IS NOT NULL GROUP BY cohort_date, date
"""

PRODUCTS_VIEWED_TOGETHER = SILVER_CTE + """
, v AS (SELECT DISTINCT session_id, product_id FROM silver WHERE event_type = 'page_view' AND product_id <> 'unknown'),
n AS (SELECT product_id, count(*) AS n FROM v GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS sessions,
       CAST(any_value(na.n) AS BIGINT) AS sessions_a, CAST(any_value(nb.n) AS BIGINT) AS sessions_b
FROM v a JOIN v b ON a.session_id = b.session_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

LATE_ARRIVAL_PROFILE = SILVER_CTE + """
, lags AS (SELECT year, month, day, landing - date AS lag_days FROM silver)
SELECT year, month, day, CAST(lag_days AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS events,
       100.0 * count(*) / (SELECT count(*) FROM lags t WHERE (t.year, t.month, t.day) = (l.year, l.month, l.day)) AS share_pct,
       100.0 * (SELECT count(*) FROM lags t WHERE (t.year, t.month, t.day) = (l.year, l.month, l.day) AND t.lag_days <= l.lag_days)
         / CASE WHEN lag_days IS NOT NULL THEN
             (SELECT count(t.lag_days) FROM lags t WHERE (t.year, t.month, t.day) = (l.year, l.month, l.day)) END AS covered_pct
FROM lags l GROUP BY year, month, day, lag_days
"""

DEDUPLICATE_EVENTS = SILVER_CTE + """
SELECT event_id, user_id, event_type, "timestamp", product_id, category, price, device, ip_address, hour, session_id,
       strftime(min(landing), '%Y') AS year, strftime(min(landing), '%m') AS month, strftime(min(landing), '%d') AS day,
       CAST(count(*) AS BIGINT) AS deliveries
FROM silver GROUP BY ALL
"""
