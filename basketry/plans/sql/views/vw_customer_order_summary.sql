-- Every customer with the number of orders, valid revenue and purchase dates, returns and cancellations.
WITH ordered AS (
  SELECT customer_id, COUNT(*) AS order_count,
         SUM(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE order_status IN ('Completed', 'Shipped')) AS revenue,
         MIN(order_date) FILTER (WHERE order_status IN ('Completed', 'Shipped')) AS first_purchase_date,
         MAX(order_date) FILTER (WHERE order_status IN ('Completed', 'Shipped')) AS last_purchase_date,
         COUNT_IF(order_status = 'Returned') AS returned_orders, COUNT_IF(order_status = 'Cancelled') AS cancelled_orders
  FROM ${db}.orders GROUP BY customer_id)
SELECT c.customer_id, customer_name, gender, age, city, state, country, signup_date,
       COALESCE(order_count, 0) AS order_count, CAST(COALESCE(revenue, 0) AS DOUBLE) AS valid_revenue,
       first_purchase_date, last_purchase_date, COALESCE(returned_orders, 0) AS returned_orders,
       COALESCE(cancelled_orders, 0) AS cancelled_orders
FROM ${db}.customers c LEFT JOIN ordered o ON c.customer_id = o.customer_id
