SELECT category, count(*) AS lines, sum(final_price)::DECIMAL(20,2) AS revenue,
       coalesce(sum(final_price)::DOUBLE / nullif(sum(sum(final_price)) OVER (), 0)::DOUBLE, 0) AS revenue_share
FROM shop_order_items JOIN shop_products USING (product_id)
GROUP BY category
