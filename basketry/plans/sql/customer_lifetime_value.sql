-- The 1000 customers who brought the most revenue, with lifecycle status and revenue rank.
-- Whoever outranks one of them is among them too, so only these rows are ranked.
WITH best AS (SELECT * FROM history ORDER BY revenue DESC, customer_id LIMIT 1000),
staged AS (
  SELECT *, CASE WHEN order_count = 1 THEN 'One-Time'
                 WHEN recency_days > 180 THEN 'At Risk'
                 WHEN order_count >= 5 AND recency_days <= 90 THEN 'Loyal Active'
                 ELSE 'Repeat Active' END AS lifecycle_status
  FROM best)
SELECT customer_id, customer_name, city, state, country, order_count, CAST(revenue AS DOUBLE) AS lifetime_revenue,
       first_purchase_date, last_purchase_date, recency_days AS days_since_last_purchase,
       CAST(ROUND(CAST(CAST(revenue AS DOUBLE) / order_count AS DECIMAL(38,8)), 2) AS DOUBLE) AS customer_aov,
       lifecycle_status, CAST(RANK() OVER (ORDER BY revenue DESC) AS INT) AS customer_revenue_rank
FROM staged
