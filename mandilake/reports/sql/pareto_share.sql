-- uses: ranked_customers
SELECT count(*) AS customers,
       count(*) FILTER (in_quintile) AS quintile_customers,
       coalesce(sum(spend) FILTER (in_quintile)::DOUBLE / nullif(sum(spend), 0)::DOUBLE, 0) AS quintile_share,
       count(*) FILTER (in_floor) AS floor_customers,
       coalesce(sum(spend) FILTER (in_floor)::DOUBLE / nullif(sum(spend), 0)::DOUBLE, 0) AS floor_share
FROM (SELECT spend, place <= ceil(n / 5) AS in_quintile, place <= greatest(n // 5, 1) AS in_floor FROM ranked_customers)
