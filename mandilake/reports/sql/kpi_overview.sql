-- uses: latest_snapshots
WITH figures AS (
    SELECT count(*) AS total_orders,
           (SELECT coalesce(sum(final_price), 0)::DECIMAL(20,2) FROM shop_order_items) AS revenue,
           count(*) FILTER (delivery_status = 'IN TRANSIT') AS in_transit,
           count(*) FILTER (delivery_status = 'DELIVERED') AS delivered,
           count(*) FILTER (delivery_status = 'DELAYED') AS delayed,
           count(*) FILTER (delivery_status = 'RETURNED') AS returned
    FROM shop_orders
)
SELECT total_orders, revenue, coalesce(revenue::DOUBLE / nullif(total_orders, 0), 0) AS aov,
       (SELECT coalesce(avg(discount_pct), 0) FROM shop_order_items) AS avg_discount_pct,
       coalesce(returned / nullif(total_orders, 0), 0) AS return_rate,
       coalesce(delayed / nullif(delivered + delayed, 0), 0) AS delayed_rate,
       in_transit, delivered, delayed, returned,
       (SELECT count(*) FROM latest_snapshots WHERE latest_stock < 20) AS stock_critical
FROM figures
