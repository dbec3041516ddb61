-- uses: price_errors
SELECT bin, bin * 5 / 60 AS bin_start, count(*) AS row_count, max(error) AS max_error
FROM (SELECT error, if(error > 5, 60, least(floor(error * 12), 59))::INT AS bin FROM price_errors)
GROUP BY bin
