-- Revenue, profit, margin and units per category and sub-category.
SELECT category, sub_category, CAST(ROUND(SUM(net), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS gross_profit,
       CAST(ROUND(CAST(CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(net) AS DOUBLE), 0) * 100.0 AS DECIMAL(38,8)), 2)
            AS DOUBLE) AS profit_margin_pct,
       SUM(quantity) AS units_sold
FROM valid_lines GROUP BY category, sub_category
