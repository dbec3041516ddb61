-- uses: seller_performance
SELECT seller_id, (row_number() OVER (ORDER BY revenue DESC, seller_id))::INT AS attention_rank, revenue, avg_rating,
       delayed_rate, return_rate, count(*) OVER () AS flagged_total
FROM (SELECT * FROM seller_performance ORDER BY revenue DESC, seller_id LIMIT 200)
WHERE len(flags) > 0
QUALIFY attention_rank <= 5
