-- One row: the order lines that lack a parent, a key or a consistent price.
SELECT count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS without_order,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM shop_products)) AS without_product,
       count(*) FILTER (order_id IS NULL OR product_id IS NULL OR seller_id IS NULL) AS without_key,
       count(*) FILTER (
           abs(final_price - round(unit_price::DECIMAL(20,2) * quantity * (100 - discount_pct) * 0.01, 2)) > 5
       ) AS mispriced,
       count(*) FILTER (
           quantity < 1 OR discount_pct NOT BETWEEN 0 AND 70 OR unit_price <= 0 OR final_price < 0) AS out_of_range
FROM shop_order_items
