-- Units, revenue, discount, profit and margin per discount bucket present among valid lines.
SELECT CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN 'Low: 1-10%'
            WHEN discount <= 0.20 THEN 'Medium: 11-20%' ELSE 'High: 21%+' END AS discount_bucket,
       SUM(quantity) AS units_sold, CAST(ROUND(SUM(net), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(disc), 2) AS DOUBLE) AS discount_amount, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS gross_profit,
       CAST(ROUND(CAST(CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(net) AS DOUBLE), 0) * 100.0 AS DECIMAL(38,8)), 2)
            AS DOUBLE) AS profit_margin_pct
FROM valid_lines GROUP BY 1
