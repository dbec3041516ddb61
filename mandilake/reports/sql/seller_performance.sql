-- uses: ordered_lines
SELECT *, list_where(['Low rating', 'Delays', 'Returns'],
                     [avg_rating < 3.5, delayed_rate > 0.6, return_rate > 0.2]) AS flags
FROM (
    SELECT seller_id, sum(final_price)::DECIMAL(20,2) AS revenue, count(*) AS lines,
           sum(seller_rating_at_sale)::DOUBLE / count(*) AS avg_rating,
           coalesce(count(*) FILTER (delivery_status = 'DELAYED')
               / nullif(count(*) FILTER (delivery_status IN ('DELIVERED', 'DELAYED')), 0), 0) AS delayed_rate,
           count(*) FILTER (delivery_status = 'RETURNED') / count(*) AS return_rate
    FROM ordered_lines
    GROUP BY seller_id
)
