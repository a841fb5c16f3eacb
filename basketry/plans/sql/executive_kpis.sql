-- Headline KPIs; returned_orders counts return rows.
WITH valid AS (SELECT * FROM orders WHERE order_status IN ('Completed', 'Shipped')),
per_customer AS (SELECT customer_id, COUNT(*) AS n FROM valid GROUP BY customer_id)
SELECT CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS total_orders,
       (SELECT COUNT(*) FROM per_customer) AS purchasing_customers,
       CAST(ROUND(CAST(CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS average_order_value,
       CAST(ROUND(CAST(100.0 * (SELECT COUNT(*) FROM per_customer WHERE n > 1)
                       / NULLIF((SELECT COUNT(*) FROM per_customer), 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS repeat_customer_rate_pct,
       (SELECT COUNT(*) FROM returns) AS returned_orders
FROM valid
