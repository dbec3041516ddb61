SELECT seller_id, (row_number() OVER (ORDER BY sum(final_price) DESC, seller_id))::INT AS revenue_rank,
       sum(final_price)::DECIMAL(20,2) AS revenue, count(*) AS lines, avg(seller_rating_at_sale) AS avg_rating
FROM shop_order_items
GROUP BY seller_id
