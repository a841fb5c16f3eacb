-- Recency, frequency and monetary value of every purchasing customer on ${as_of}.
WITH bought AS (
  SELECT customer_id, DATEDIFF(DATE'${as_of}', MAX(order_date)) AS recency_days, COUNT(*) AS frequency,
         CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM ${db}.orders WHERE order_status IN ('Completed', 'Shipped') GROUP BY customer_id)
SELECT customer_id, customer_name, recency_days, frequency, monetary
FROM bought JOIN ${db}.customers USING (customer_id)
