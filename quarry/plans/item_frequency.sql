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
)
SELECT product_id, count(DISTINCT order_id) AS order_count,
       (SELECT count(DISTINCT order_id) FROM clean_lines) AS total_orders,
       CAST(round(CAST(count(DISTINCT order_id) AS DECIMAL(38,10))
                  / (SELECT count(DISTINCT order_id) FROM clean_lines), 4) AS DOUBLE) AS frequency_items
FROM clean_lines GROUP BY product_id
