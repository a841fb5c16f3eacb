-- Monthly revenue rounded per month, positional growth and running total.
WITH monthly AS (
  SELECT TRUNC(order_date, 'MM') AS order_month, ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))), 2) AS revenue,
         COUNT(*) AS orders
  FROM orders WHERE order_status IN ('Completed', 'Shipped') GROUP BY TRUNC(order_date, 'MM'))
SELECT order_month, CAST(revenue AS DOUBLE) AS revenue, orders,
       CAST(ROUND(CAST(CAST(revenue AS DOUBLE) / orders AS DECIMAL(38,8)), 2) AS DOUBLE) AS aov,
       CAST(ROUND(CAST(CAST(revenue - LAG(revenue, 1) OVER (ORDER BY order_month) AS DOUBLE) * 100.0
            / NULLIF(CAST(LAG(revenue, 1) OVER (ORDER BY order_month) AS DOUBLE), 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS month_over_month_growth_pct,
       CAST(ROUND(CAST(CAST(revenue - LAG(revenue, 12) OVER (ORDER BY order_month) AS DOUBLE) * 100.0
            / NULLIF(CAST(LAG(revenue, 12) OVER (ORDER BY order_month) AS DOUBLE), 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS year_over_year_growth_pct,
       CAST(ROUND(SUM(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
            AS DOUBLE) AS running_revenue_total
FROM monthly
