SELECT CASE WHEN discount_pct < 10 THEN '0-10' WHEN discount_pct < 30 THEN '10-30'
            WHEN discount_pct < 50 THEN '30-50' ELSE '50-70' END AS band,
       count(*) AS lines, sum(final_price)::DECIMAL(20,2) AS revenue
FROM shop_order_items
GROUP BY band
