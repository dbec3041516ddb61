-- The order lines whose order is known, each beside that order.
SELECT * FROM shop_order_items JOIN shop_orders USING (order_id)
