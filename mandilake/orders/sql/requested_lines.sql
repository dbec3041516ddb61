-- One row per line of each request to create an order.
SELECT request_id, received_at, order_date, generate_subscripts(order_lines, 1)::INT AS line_no,
       unnest(order_lines, recursive := true)
FROM (SELECT DISTINCT * FROM order_requests WHERE kind = 'create')
