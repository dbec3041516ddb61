-- uses: screened_feed
SELECT arrived.*, rules FROM screened_feed WHERE len(rules) > 0
