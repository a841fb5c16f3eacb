-- One row per customer with a valid order (shared by the customer analyses); ${as_of} is the analysis date.
-- Orders are summed per customer before names are joined, so an account with very many orders is one row there.
WITH bought AS (
  SELECT customer_id, COUNT(*) AS order_count, SUM(CAST(total_amount AS DECIMAL(18,2))) AS revenue,
         MIN(order_date) AS first_purchase_date, MAX(order_date) AS last_purchase_date
  FROM orders WHERE order_status IN ('Completed', 'Shipped') GROUP BY customer_id)
SELECT customer_id, customer_name, city, state, country, order_count, revenue, first_purchase_date, last_purchase_date,
       DATEDIFF(DATE'${as_of}', last_purchase_date) AS recency_days
FROM bought JOIN customers USING (customer_id)
