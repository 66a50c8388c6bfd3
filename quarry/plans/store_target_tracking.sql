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
), monthly AS (
  SELECT user_id, date_trunc('month', order_date)::DATE AS date_ref,
         CAST(sum(revenue) * 100 AS HUGEINT) AS cents
  FROM clean_lines GROUP BY ALL
), stats AS (
  SELECT m.*, s.monthly_revenue_target,
         sum(cents) OVER (PARTITION BY m.user_id) AS all_cents,
         count(*) OVER (PARTITION BY m.user_id) AS all_n,
         sum(cents) OVER w AS run_cents,
         count(*) OVER w AS run_n,
         sum(s.monthly_revenue_target) OVER w AS run_target
  FROM monthly m LEFT JOIN stores s USING (user_id)
  WINDOW w AS (PARTITION BY m.user_id ORDER BY m.date_ref ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
-- means of cents rounded half away from zero to whole cents, in integer arithmetic
SELECT date_ref, user_id, cents / 100.0 AS revenue, monthly_revenue_target,
       sign(all_cents) * ((abs(all_cents) * 2 + all_n) // (2 * all_n)) / 100.0 AS avg_store_sales,
       sign(run_cents) * ((abs(run_cents) * 2 + run_n) // (2 * run_n)) / 100.0 AS avg_ytd_revenue,
       run_cents / 100.0 AS ytd_revenue,
       round(run_target, 2) AS ytd_target,
       round(monthly_revenue_target * 12, 0) AS yearly_revenue_target
FROM stats
