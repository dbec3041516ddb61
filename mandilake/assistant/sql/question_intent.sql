-- uses: city_performance
WITH parsed AS (
    SELECT question_id, lower(question) AS text,
           nullif(regexp_extract(text, 'order[\t-\r\x1C-\x1F\x{85}\p{Z}]*#?([0-9]+)', 1), '') AS order_number,
           nullif(regexp_extract(text, '(^|[^\p{L}\p{N}_])top[\t-\r\x1C-\x1F\x{85}\p{Z}]*([0-9]+)', 2), '')
               AS top_number,
           (SELECT city FROM city_performance WHERE contains(lower(question), lower(city))
            ORDER BY revenue DESC, city LIMIT 1) AS city
    FROM questions
)
SELECT question_id, CASE
           WHEN NOT regexp_matches(text, '[^\t-\r\x1C-\x1F\x{85}\p{Z}]') THEN 'help'
           WHEN order_number IS NOT NULL THEN 'order_status'
           WHEN top_number IS NOT NULL AND text LIKE '%seller%' THEN 'top_sellers'
           WHEN text LIKE '%seller%' AND regexp_matches(text, 'attention|worst|flag') THEN 'sellers_attention'
           WHEN regexp_matches(text, 'forecast|predict|projection') THEN 'forecast'
           WHEN regexp_matches(text, 'reorder|restock|inventory')
               OR (text LIKE '%stock%' AND regexp_matches(text, 'critical|low|alert|need|products'))
               THEN 'stock_critical'
           WHEN text LIKE '%discount%' THEN 'discounts'
           WHEN regexp_matches(text, 'aov|average order|basket') THEN 'aov'
           WHEN text LIKE '%return%' AND regexp_matches(text, 'rate|how many|%|percent') THEN 'return_rate'
           WHEN text LIKE '%delay%' THEN if(city IS NULL, 'delayed_rate', 'delayed_by_city')
           WHEN regexp_matches(text, 'category|categories|mix') THEN 'categories'
           WHEN regexp_matches(text, 'citi|region') THEN if(city IS NULL, 'cities', 'city_detail')
           WHEN regexp_matches(text, 'revenue|sales|turnover') THEN 'revenue'
           WHEN regexp_matches(text, 'quality|dq|pipeline|health|gate') THEN 'dq'
           WHEN regexp_matches(text, 'pareto|concentration|top 20') THEN 'pareto'
           WHEN regexp_matches(text, 'help|what can you|capabilit') THEN 'help'
           ELSE 'unknown'
       END AS intent,
       city, CASE intent WHEN 'order_status' THEN order_number WHEN 'top_sellers' THEN top_number END AS number
FROM parsed
