WITH parsed AS (
  SELECT order_id, user_id, product_id,
         regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d_txt,
         regexp_replace(revenue, '^\s+|\s+$', '', 'g') AS r_txt
  FROM order_facts
), clean_lines AS (
  SELECT DISTINCT order_id,
         CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) AS order_date,
         user_id, product_id,
         CAST(replace(replace(r_txt, '.', ''), ',', '.') AS DECIMAL(18,2)) AS revenue
  FROM parsed
  WHERE regexp_full_match(d_txt, '\d{1,2}/\d{1,2}/\d{4}')
    AND try_strptime(d_txt, '%d/%m/%Y') IS NOT NULL
    AND regexp_full_match(r_txt, '-?(\d{1,3}(\.\d{3})+|\d+)(,\d{1,2})?')
    AND user_id IS NOT NULL AND product_id IS NOT NULL
), items AS (
  SELECT c.order_id, lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS item
  FROM clean_lines c LEFT JOIN products p USING (product_id)
), baskets AS (
  SELECT DISTINCT order_id, item FROM items
), sized AS (
  SELECT order_id, item, count(*) OVER (PARTITION BY order_id) AS k FROM baskets
), pairs AS (
  SELECT l.item AS a, r.item AS b, count(*) AS n
  FROM sized l JOIN baskets r ON l.order_id = r.order_id
  WHERE l.item IS DISTINCT FROM r.item OR l.k = 1
  GROUP BY ALL
), totals AS (
  SELECT a, b, n,
         sum(n) OVER (PARTITION BY a) AS ta,
         sum(n) OVER (PARTITION BY b) AS tb,
         sum(n) OVER () AS t
  FROM pairs
), ratios AS (
  SELECT *, round(CAST(n AS DECIMAL(38,10)) / t, 4) AS support,
         round(CAST(n AS DECIMAL(38,10)) / ta, 4) AS confidence,
         round(CAST(tb AS DECIMAL(38,10)) / t, 4) AS denominator_lift
  FROM totals WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
)
SELECT a AS category_a, b AS category_b, n AS order_count, ta AS total_orders_item_a,
       tb AS total_orders_item_b, t AS total_orders_company,
       CAST(support AS DOUBLE) AS support, CAST(confidence AS DOUBLE) AS confidence,
       CAST(denominator_lift AS DOUBLE) AS denominator_lift,
       CAST(CASE WHEN denominator_lift <> 0 THEN round(confidence / denominator_lift, 4) END AS DOUBLE) AS lift
FROM ratios
