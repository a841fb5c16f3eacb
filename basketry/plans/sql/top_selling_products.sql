-- Top 50 products by valid revenue with overall rank and dense rank in category.
WITH per_product AS (
  SELECT product_id, product_name, category, SUM(quantity) AS units_sold, ROUND(SUM(net), 2) AS revenue
  FROM valid_lines GROUP BY product_id, product_name, category)
SELECT product_id, product_name, category, units_sold, CAST(revenue AS DOUBLE) AS revenue,
       CAST(RANK() OVER (ORDER BY revenue DESC) AS INT) AS overall_revenue_rank,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS INT) AS category_revenue_dense_rank
FROM per_product ORDER BY revenue DESC, product_id LIMIT 50
