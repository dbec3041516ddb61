-- uses: ranked_sellers
SELECT * FROM ranked_sellers WHERE revenue_rank <= 10
