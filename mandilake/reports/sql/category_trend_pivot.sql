-- uses: category_trend
SELECT month,
       max(revenue) FILTER (category = 'Electronics') AS electronics,
       max(revenue) FILTER (category = 'Home') AS home,
       max(revenue) FILTER (category = 'Sports') AS sports,
       max(revenue) FILTER (category = 'Beauty') AS beauty,
       max(revenue) FILTER (category = 'Clothing') AS clothing
FROM category_trend
GROUP BY month
