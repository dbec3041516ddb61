WITH asked AS (
    SELECT DISTINCT request_id, received_at, order_id, delivery_status AS wanted
    FROM order_requests WHERE kind = 'status'
), standing AS (
    SELECT request_id, order_id, wanted, CASE
        WHEN delivery_status IS NULL OR delivery_status IN ('DELIVERED', 'DELAYED', 'RETURNED') THEN delivery_status
        ELSE coalesce(
            first_value(CASE WHEN wanted IN ('DELIVERED', 'DELAYED', 'RETURNED') THEN wanted END IGNORE NULLS) OVER (
                PARTITION BY order_id ORDER BY received_at, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            delivery_status)
    END AS status_before
    FROM asked LEFT JOIN shop_orders USING (order_id)
)
SELECT request_id, order_id, CASE
           WHEN order_id IS NULL OR coalesce(wanted, '') NOT IN ('IN TRANSIT', 'DELIVERED', 'DELAYED', 'RETURNED')
               THEN 'invalid'
           WHEN status_before IS NULL THEN 'not_found'
           WHEN status_before IN ('DELIVERED', 'DELAYED', 'RETURNED') THEN 'terminal'
           WHEN wanted = 'IN TRANSIT' THEN 'illegal'
           ELSE 'applied'
       END AS outcome,
       status_before, CASE outcome WHEN 'applied' THEN wanted ELSE status_before END AS status_after
FROM standing
