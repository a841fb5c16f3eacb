-- Dense rank of every sold product within its category by revenue and by gross profit.
WITH per_product AS (
  SELECT category, product_id, product_name, ROUND(SUM(net), 2) AS revenue, ROUND(SUM(profit), 2) AS gross_profit
  FROM valid_lines GROUP BY category, product_id, product_name)
SELECT category, product_id, product_name, CAST(revenue AS DOUBLE) AS revenue, CAST(gross_profit AS DOUBLE) AS gross_profit,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS INT) AS revenue_rank_in_category,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY gross_profit DESC) AS INT) AS profit_rank_in_category
FROM per_product
