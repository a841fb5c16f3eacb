-- Top 1000 repeat customers silent for more than 180 days, by revenue.
SELECT customer_id, customer_name, order_count AS valid_orders, CAST(revenue AS DOUBLE) AS revenue,
       last_purchase_date, recency_days,
       CASE WHEN recency_days > 365 THEN 'Lost' WHEN recency_days > 180 THEN 'At Risk'
            WHEN recency_days > 90 THEN 'Needs Attention' ELSE 'Active' END AS churn_status
FROM history WHERE order_count >= 2 AND recency_days > 180
ORDER BY revenue DESC, recency_days DESC, customer_id LIMIT 1000
