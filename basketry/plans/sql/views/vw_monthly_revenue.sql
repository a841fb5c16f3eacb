-- Valid revenue, orders, customers and order value per month.
WITH months AS (
  SELECT CAST(TRUNC(order_date, 'MM') AS DATE) AS order_month, customer_id, COUNT(*) AS orders,
         SUM(CAST(total_amount AS DECIMAL(18,2))) AS revenue
  FROM ${db}.orders WHERE order_status IN ('Completed', 'Shipped') GROUP BY 1, 2)
SELECT order_month, CAST(SUM(revenue) AS DOUBLE) AS revenue, SUM(orders) AS orders, COUNT(*) AS customers,
       CAST(ROUND(CAST(CAST(SUM(revenue) AS DOUBLE) / SUM(orders) AS DECIMAL(38,8)), 2) AS DOUBLE) AS aov
FROM months GROUP BY order_month
