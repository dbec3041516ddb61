-- uses: latest_product_reports
SELECT * EXCLUDE (as_of, landed_on, first_landed_on) FROM latest_product_reports
