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
), per_item AS (
  SELECT order_id, product_id, sum(revenue) AS item_rev FROM clean_lines GROUP BY ALL
), cents AS (
  SELECT order_id, product_id, CAST(item_rev * 100 AS HUGEINT) AS a,
         CAST(sum(item_rev) OVER (PARTITION BY order_id) * 100 AS HUGEINT) AS b,
         count(*) OVER (PARTITION BY order_id) AS k
  FROM per_item
), shares AS (
  -- a / b and 1 / k in thousandths, rounded half away from zero, in integer arithmetic
  SELECT product_id,
         CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((abs(a) * 2000 + abs(b)) // (2 * abs(b))) END AS rev_share,
         ((2000 + k) // (2 * k)) AS qty_share
  FROM cents
)
-- exact mean of 3-place shares, rounded half away from zero to 4 places
SELECT product_id, order_count,
       CASE WHEN n_rev > 0 THEN sign(s_rev) * ((abs(s_rev) * 20 + n_rev) // (2 * n_rev)) / 10000.0 END AS share_of_wallet,
       sign(s_qty) * ((abs(s_qty) * 20 + order_count) // (2 * order_count)) / 10000.0 AS qty_share
FROM (
  SELECT product_id, count(*) AS order_count, count(rev_share) AS n_rev,
         sum(rev_share) AS s_rev,
         sum(qty_share) AS s_qty
  FROM shares GROUP BY product_id
)
