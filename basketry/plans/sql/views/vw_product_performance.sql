-- Every product with valid units, revenue, profit and margin; zero for unsold products.
WITH sold AS (
  SELECT i.product_id, SUM(i.quantity) AS units,
         SUM(CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.price_per_unit AS DECIMAL(18,2))
             * (1 - CAST(i.discount AS DECIMAL(18,2)))) AS revenue
  FROM ${db}.order_items i JOIN ${db}.orders o ON i.order_id = o.order_id
  WHERE o.order_status IN ('Completed', 'Shipped') GROUP BY i.product_id),
earned AS (
  SELECT p.*, units, revenue, revenue - units * CAST(p.cost_price AS DECIMAL(18,2)) AS profit
  FROM ${db}.products p LEFT JOIN sold s ON p.product_id = s.product_id)
SELECT product_id, product_name, category, sub_category, brand, COALESCE(units, 0) AS units_sold,
       CAST(ROUND(COALESCE(revenue, 0), 2) AS DOUBLE) AS revenue, CAST(ROUND(COALESCE(profit, 0), 2) AS DOUBLE) AS gross_profit,
       CAST(ROUND(CAST(TRY_DIVIDE(CAST(profit AS DOUBLE), CAST(revenue AS DOUBLE)) * 100 AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS profit_margin_pct
FROM earned
