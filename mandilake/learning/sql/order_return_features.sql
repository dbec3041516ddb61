-- uses: gold_fact_sales
WITH history AS (
    SELECT this.order_id, this.customer_id, count(earlier.order_id) AS prior_orders,
           count(*) FILTER (earlier.delivery_status = 'RETURNED') AS prior_returns,
           max(earlier.order_date) AS last_order_date
    FROM shop_orders AS this
    LEFT JOIN shop_orders AS earlier ON earlier.customer_id = this.customer_id AND earlier.order_date < this.order_date
    GROUP BY ALL
)
SELECT order_item_id, order_id, customer_id, order_date, payment_method, device, category, brand, quantity, unit_price,
       discount_pct, (delivery_status = 'RETURNED')::INT AS is_returned, prior_orders, prior_returns,
       coalesce(prior_returns / nullif(prior_orders, 0), 0) AS prior_return_rate,
       (order_date - first_purchase_date)::INT AS tenure_days,
       coalesce(order_date - last_order_date, tenure_days)::INT AS days_since_last
FROM gold_fact_sales JOIN history USING (order_id) JOIN shop_customers USING (customer_id)
WHERE delivery_status IN ('DELIVERED', 'DELAYED', 'RETURNED')
