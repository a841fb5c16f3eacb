-- Valid order lines with exact line amounts (shared by the line-level analyses).
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.discount, p.product_name, p.category, p.sub_category,
       CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.price_per_unit AS DECIMAL(18,2))
         * (1 - CAST(i.discount AS DECIMAL(18,2))) AS net,
       CAST(i.quantity AS DECIMAL(10,0)) * (CAST(i.price_per_unit AS DECIMAL(18,2))
         * (1 - CAST(i.discount AS DECIMAL(18,2))) - CAST(p.cost_price AS DECIMAL(18,2))) AS profit,
       CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.price_per_unit AS DECIMAL(18,2)) * CAST(i.discount AS DECIMAL(18,2))
         AS disc
FROM order_items i
JOIN orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.order_status IN ('Completed', 'Shipped')
