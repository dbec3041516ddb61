-- uses: gold_fact_sales, gold_sales_daily, gold_customer_360, gold_inventory_kpis
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(final_price), 0)::DECIMAL(20,2) AS revenue
FROM gold_fact_sales
UNION ALL SELECT 'sales_daily', count(*), coalesce(sum(revenue), 0)::DECIMAL(20,2) FROM gold_sales_daily
UNION ALL SELECT 'customer_360', count(*), coalesce(sum(lifetime_revenue), 0)::DECIMAL(20,2) FROM gold_customer_360
UNION ALL SELECT 'inventory_kpis', count(*), NULL FROM gold_inventory_kpis
UNION ALL SELECT 'dim_customer', count(*), NULL FROM shop_customers
UNION ALL SELECT 'dim_product', count(*), NULL FROM shop_products
UNION ALL SELECT 'dim_date', DATE '2026-03-31' - DATE '2024-03-31' + 1, NULL
