WITH rows_once AS (SELECT DISTINCT * FROM dept_daily),
daily AS (
  SELECT department_id, order_date, coalesce(sum(gross_sales), 0.0) AS gross_sales,
         count(*) AS row_count
  FROM rows_once GROUP BY ALL
), span AS (
  SELECT department_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
  FROM daily GROUP BY department_id
)
SELECT s.department_id, s.order_date, coalesce(d.gross_sales, 0.0) AS gross_sales,
       coalesce(d.row_count, 0) AS row_count
FROM span s LEFT JOIN daily d USING (department_id, order_date)
