-- Customers, orders, revenue and order value per country, state and city.
SELECT country, state, city, COUNT(*) AS customers, SUM(order_count) AS orders,
       CAST(SUM(revenue) AS DOUBLE) AS revenue,
       CAST(ROUND(CAST(CAST(SUM(revenue) AS DOUBLE) / SUM(order_count) AS DECIMAL(38,8)), 2) AS DOUBLE) AS aov
FROM history
GROUP BY country, state, city
