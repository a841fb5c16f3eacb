-- Valid customers, orders and revenue per month, split into new and returning customers.
-- Orders are summed per customer and month first: no customer has more rows than there are months.
WITH months AS (
  SELECT customer_id, TRUNC(order_date, 'MM') AS order_month, COUNT(*) AS orders,
         SUM(CAST(total_amount AS DECIMAL(18,2))) AS revenue
  FROM orders WHERE order_status IN ('Completed', 'Shipped') GROUP BY 1, 2),
dated AS (SELECT *, MIN(order_month) OVER (PARTITION BY customer_id) AS first_month FROM months)
SELECT order_month,
       CASE WHEN order_month = first_month THEN 'New Customer' ELSE 'Returning Customer' END AS customer_type,
       COUNT(*) AS customers, SUM(orders) AS orders, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM dated
GROUP BY 1, 2
