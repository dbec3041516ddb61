-- uses: screened_feed
SELECT * EXCLUDE (arrived, rules) FROM screened_feed WHERE len(rules) = 0
