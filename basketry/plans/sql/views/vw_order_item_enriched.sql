-- Order lines with their order and product; amounts rounded to cents per line.
WITH priced AS (
  SELECT i.*, CAST(quantity AS DECIMAL(10,0)) * CAST(price_per_unit AS DECIMAL(18,2)) AS gross,
         CAST(discount AS DECIMAL(18,2)) AS share
  FROM ${db}.order_items i)
SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, CAST(TRUNC(o.order_date, 'MM') AS DATE) AS order_month,
       o.order_status, o.payment_method, l.product_id, p.product_name, p.category, p.sub_category, p.brand,
       l.quantity, l.price_per_unit, l.discount, p.cost_price,
       CAST(ROUND(l.gross, 2) AS DOUBLE) AS gross_line_amount,
       CAST(ROUND(l.gross * l.share, 2) AS DOUBLE) AS discount_amount,
       CAST(ROUND(l.gross - l.gross * l.share, 2) AS DOUBLE) AS net_line_amount,
       CAST(ROUND(l.gross - l.gross * l.share - CAST(l.quantity AS DECIMAL(10,0)) * CAST(p.cost_price AS DECIMAL(18,2)), 2)
            AS DOUBLE) AS gross_profit
FROM priced l
JOIN ${db}.orders o ON l.order_id = o.order_id
JOIN ${db}.products p ON l.product_id = p.product_id
