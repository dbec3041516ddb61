-- The figure that answers each question. The wording of the answers is left open.
-- uses: question_intent, kpi_overview, city_performance, discount_bands, category_revenue, ranked_sellers
-- uses: sellers_attention, pareto_share, shop_dq_checks, orders_nested
SELECT question_id, intent, CASE intent
    WHEN 'revenue' THEN (SELECT revenue FROM kpi_overview)
    WHEN 'aov' THEN (SELECT aov FROM kpi_overview)
    WHEN 'return_rate' THEN (SELECT return_rate FROM kpi_overview)
    WHEN 'delayed_rate' THEN (SELECT delayed_rate FROM kpi_overview)
    WHEN 'stock_critical' THEN (SELECT stock_critical FROM kpi_overview)
    WHEN 'delayed_by_city' THEN (SELECT delayed_rate FROM city_performance WHERE city = asked.city)
    WHEN 'city_detail' THEN (SELECT revenue FROM city_performance WHERE city = asked.city)
    WHEN 'cities' THEN (SELECT max(revenue) FROM city_performance)
    WHEN 'discounts' THEN (SELECT max(revenue) FROM discount_bands)
    WHEN 'categories' THEN (SELECT max(revenue) FROM category_revenue)
    WHEN 'top_sellers' THEN (
        SELECT coalesce(sum(revenue), 0) FROM ranked_sellers WHERE revenue_rank <= least(number::DOUBLE, 50))
    WHEN 'sellers_attention' THEN (SELECT coalesce(max(flagged_total), 0) FROM sellers_attention)
    WHEN 'pareto' THEN (SELECT quintile_share FROM pareto_share)
    WHEN 'dq' THEN (SELECT count(*) FROM shop_dq_checks WHERE violations > 0)
    WHEN 'order_status' THEN (SELECT total FROM orders_nested WHERE order_id = TRY_CAST(number AS BIGINT))
END::DOUBLE AS value
FROM question_intent AS asked
