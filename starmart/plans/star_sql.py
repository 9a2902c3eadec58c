"""The star schema restated in plain SQL over the source tables.

These common table expressions state, independently of the DataFrame code, what
the warehouse tables hold. Tests run them in DuckDB over the same Parquet files
and compare with the Spark results.
"""

# Date dimension, line-grain fact, first-item fact.
STAR_CTES = """
WITH
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY first_order) AS BIGINT) AS date_id, date,
         CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
  FROM (SELECT CAST(order_date AS DATE) AS date, min(order_id) AS first_order
        FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY 1) d),
order_lines AS (
  SELECT i.order_item_id, i.order_id, o.company_id, o.customer_id, o.order_date,
         i.product_id, i.quantity, i.price
  FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id),
fact_order_lines AS (
  SELECT l.order_item_id, l.order_id, l.company_id, l.customer_id, l.product_id, d.date_id,
         CAST(NULL AS BIGINT) AS device_id, l.quantity,
         CAST(l.quantity * l.price AS DECIMAL(10,2)) AS total_amount,
         CAST(CAST(l.order_date AS DATE) AS TIMESTAMP) AS order_timestamp
  FROM order_lines l JOIN dim_date d ON d.date = CAST(l.order_date AS DATE)),
fact_orders AS (
  SELECT order_id, company_id, customer_id, product_id, date_id, device_id, quantity,
         total_amount, order_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn
        FROM fact_order_lines) f
  WHERE rn = 1),
hits AS (SELECT DISTINCT * FROM web_hits),
dim_device AS (
  SELECT CAST(row_number() OVER (ORDER BY weblog_id) AS BIGINT) AS device_id, weblog_id,
         device_type, user_agent, customer_id
  FROM hits),
first_hit AS (
  SELECT h.customer_id, d.device_id
  FROM (SELECT customer_id, min(weblog_id) AS weblog_id FROM hits
        WHERE customer_id IS NOT NULL GROUP BY 1) h
  JOIN dim_device d ON d.weblog_id = h.weblog_id),
fact_dev AS (
  SELECT f.order_id, f.company_id, f.customer_id, f.product_id, f.date_id, fh.device_id,
         f.quantity, f.total_amount, f.order_timestamp
  FROM fact_orders f LEFT JOIN first_hit fh ON f.customer_id = fh.customer_id),
ip_hits AS (
  SELECT weblog_id, client_ip, customer_id,
         CASE WHEN regexp_full_match(trim(client_ip), '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}')
              THEN string_split(trim(client_ip), '.') END AS parts
  FROM hits),
located AS (
  SELECT h.weblog_id, h.client_ip, h.customer_id, h.ip_number, r.country
  FROM (SELECT weblog_id, client_ip, customer_id,
               CASE WHEN CAST(parts[1] AS BIGINT) <= 255 AND CAST(parts[2] AS BIGINT) <= 255
                     AND CAST(parts[3] AS BIGINT) <= 255 AND CAST(parts[4] AS BIGINT) <= 255
                    THEN CAST(parts[1] AS BIGINT) * 16777216 + CAST(parts[2] AS BIGINT) * 65536
                         + CAST(parts[3] AS BIGINT) * 256 + CAST(parts[4] AS BIGINT) END AS ip_number
        FROM ip_hits) h
  LEFT JOIN ip_ranges r ON h.ip_number BETWEEN r.start_ip AND r.end_ip)
"""
