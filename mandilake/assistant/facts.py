"""Build the facts used to answer questions. Each is formatted once and shared by all matching questions.

A fact is a row of ``intent``, ``subject`` (the requested city or number, otherwise empty), ``value``, ``answer`` and
``sources`` (the names of the reports it is derived from).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    format_string,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from mandilake.business import Policy
from mandilake.functions.money import zero_if_null, total
from mandilake.functions.rates import as_double
from mandilake.functions.text import percent, rupees, format_thousands
from mandilake.lakehouse.marts import with_line_totals
from mandilake.operators.ordering import rank_top_n
from mandilake.operators.reshape import combine_summaries, union_by_name
from mandilake.quality.audits import run_shop_checks
from mandilake.reports import customers, sales, sellers, stock
from mandilake.sources.tables import Shop

# Maximum number of cities or categories listed in an answer; the reports contain the full list.
MAX_LISTED_ITEMS = 20

NO_FORECAST_MESSAGE = "No forecasts are stored; run the forecast refresh first."

HEADLINE_INTENTS = ("revenue", "aov", "return_rate", "delayed_rate", "stock_critical")


def headline(shop: Shop, cities: DataFrame, policy: Policy) -> DataFrame:
    """Build facts for revenue, average order value, return rate, delayed rate and critical stock."""
    revenue = rupees("revenue")
    aov = rupees("aov")
    orders = format_thousands("total_orders")
    most_delayed_df = rank_top_n(
        cities, [desc("delayed_rate"), desc("revenue"), "city"], 1, "place"
    ).agg(
        _format_list_agg(
            " It is highest in %s, at %s.",
            "place",
            "city",
            percent(col("delayed_rate")),
        ).alias("slowest")
    )
    low_stock_df = stock.build_reorder_list(shop, 5, policy).agg(
        _format_list_agg(
            " %s has %d left.", "reorder_rank", "product_id", "latest_stock"
        ).alias("lowest")
    )
    metrics_df = combine_summaries(
        sales.compute_headline_metrics(shop, policy), most_delayed_df, low_stock_df
    )
    return _explode_facts(
        metrics_df,
        _fact_struct(
            "revenue",
            "revenue",
            _format_text("Revenue stands at %s from %s orders.", revenue, orders),
            ["kpi_overview"],
        ),
        _fact_struct(
            "aov",
            "aov",
            _format_text(
                "An order is worth %s on average, over %s orders.", aov, orders
            ),
            ["kpi_overview"],
        ),
        _fact_struct(
            "return_rate",
            "return_rate",
            _format_text(
                "%s of all orders came back: %s of %s.",
                percent(col("return_rate")),
                format_thousands("returned"),
                orders,
            ),
            ["kpi_overview"],
        ),
        _fact_struct(
            "delayed_rate",
            "delayed_rate",
            _format_text(
                "The delayed share of completed deliveries is %s.%s",
                percent(col("delayed_rate")),
                "slowest",
            ),
            ["kpi_overview", "city_performance"],
        ),
        _fact_struct(
            "stock_critical",
            "stock_critical",
            _format_text(
                f"%s products have a stock below {policy.critical_stock}.%s",
                format_thousands("stock_critical"),
                "lowest",
            ),
            ["kpi_overview", "stock_critical_list"],
        ),
    )


def city_facts(cities: DataFrame) -> DataFrame:
    """Build delay and revenue facts for each city, plus the city revenue ranking."""
    city = col("city")
    delayed_pct = percent(col("delayed_rate"))
    sources = ["city_performance"]
    detail_answer = _format_text(
        "%s brings %s from %s orders, with %s delayed and %s returned.",
        city,
        rupees("revenue"),
        format_thousands("orders"),
        delayed_pct,
        percent(col("return_rate")),
    )
    delay_answer = _format_text(
        "In %s, %s of the completed deliveries were delayed.", city, delayed_pct
    )
    per_city_df = _explode_facts(
        cities,
        _fact_struct("delayed_by_city", "delayed_rate", delay_answer, sources, city),
        _fact_struct("city_detail", "revenue", detail_answer, sources, city),
    )
    return union_by_name(
        [per_city_df, _ranking_facts(cities, "cities", "city", "city_performance")]
    )


def about_categories(shop: Shop) -> DataFrame:
    """Build the fact that ranks categories by revenue."""
    return _ranking_facts(
        sales.category_revenue(shop), "categories", "category", "category_revenue"
    )


def about_discounts(shop: Shop, policy: Policy) -> DataFrame:
    """Build the fact for the discount band with the highest revenue."""
    top_band_df = (
        sales.discount_bands(shop, policy).orderBy(desc("revenue"), "band").limit(1)
    )
    answer = _format_text(
        "Discounts of %s%% earn the most: %s from %s lines.",
        "band",
        rupees("revenue"),
        format_thousands("lines"),
    )
    return _explode_facts(
        top_band_df, _fact_struct("discounts", "revenue", answer, ["discount_bands"])
    )


def about_top_sellers(shop: Shop) -> DataFrame:
    """Build a fact listing the top N sellers by revenue for every supported N."""
    n_values = sequence(col("revenue_rank"), lit(sellers.MAX_TOP_SELLERS))
    ranked_df = sellers.top_sellers(shop, sellers.MAX_TOP_SELLERS).withColumn(
        "n", explode(n_values)
    )
    all_n_df = ranked_df.sparkSession.range(
        sellers.MAX_TOP_SELLERS + 1, numPartitions=1
    ).select(col("id").alias("n"))
    top_n_df = (
        ranked_df.unionByName(all_n_df, allowMissingColumns=True)
        .groupBy("n")
        .agg(
            count("seller_id").alias("sellers"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            _format_list_agg(
                " %s: %s.", "revenue_rank", "seller_id", rupees("revenue", 0)
            ).alias("names"),
        )
    )
    answer = _format_text(
        "Revenue of the top %d comes to %s.%s", "sellers", rupees("revenue"), "names"
    )
    return _explode_facts(
        top_n_df,
        _fact_struct("top_sellers", "revenue", answer, ["top_sellers"], col("n")),
    )


def about_flagged_sellers(shop: Shop, policy: Policy) -> DataFrame:
    """Build the fact that counts the large sellers flagged for attention and lists the largest."""
    rates = [percent(col(col_name), 0) for col_name in ("delayed_rate", "return_rate")]
    template = " %s is rated %.1f, with %s delayed and %s returned."
    flagged_df = sellers.get_top_flagged_sellers(shop, policy=policy).agg(
        zeroifnull(F.max("flagged_total")).alias("flagged"),
        _format_list_agg(
            template, "attention_rank", "seller_id", "avg_rating", *rates
        ).alias("names"),
    )
    answer = _format_text(
        "%d of the largest sellers need attention.%s", "flagged", "names"
    )
    return _explode_facts(
        flagged_df,
        _fact_struct("sellers_attention", "flagged", answer, ["sellers_attention"]),
    )


def about_concentration(shop: Shop) -> DataFrame:
    """Build the fact for the revenue share of the top customer quintile."""
    answer = _format_text(
        "The best fifth of the customers brings %s of the revenue.",
        percent(col("quintile_share")),
    )
    return _explode_facts(
        customers.pareto_share(shop),
        _fact_struct("pareto", "quintile_share", answer, ["pareto_share"]),
    )


def about_quality(shop: Shop, policy: Policy) -> DataFrame:
    """Run the data quality checks and build the fact that lists those with violations."""
    failed_checks_df = (
        run_shop_checks(shop, policy)
        .filter(col("violations") > 0)
        .agg(
            count("*").alias("checks"),
            _format_list_agg(
                " %s: %s.", "check_name", "check_name", format_thousands("violations")
            ).alias("names"),
        )
    )
    answer = _format_text("%d quality checks find violations.%s", "checks", "names")
    return _explode_facts(
        failed_checks_df, _fact_struct("dq", "checks", answer, ["shop_dq_checks"])
    )


def about_orders(shop: Shop, order_ids: DataFrame) -> DataFrame:
    """Build a fact with the status and total of each requested order that exists."""
    orders = with_line_totals(
        shop.orders.join(order_ids, "order_id", "left_semi"), shop.order_items, "left"
    )
    answer = _format_text(
        "Order %d, placed by %s on %s for %s, is %s.",
        "order_id",
        "customer_id",
        col("order_date").cast("string"),
        rupees(zero_if_null("revenue")),
        "delivery_status",
    )
    fact = _fact_struct(
        "order_status",
        zero_if_null("revenue"),
        answer,
        ["orders_nested"],
        col("order_id"),
    )
    return _explode_facts(orders, fact)


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Return one row with the stored forecast horizon in ``days``, each model's total, ``answer`` and ``sources``."""
    yhat_by_model = {
        model: when(col("model") == model, col("yhat")) for model in ("rf", "seasonal")
    }
    totals_df = forecasts.agg(
        count(yhat_by_model["rf"]).cast("int").alias("days"),
        F.max("asof_date").alias("asof_date"),
        *[total(yhat).alias(f"{model}_total") for model, yhat in yhat_by_model.items()],
    )
    answer = _format_text(
        "The %d days after %s should bring %s; the seasonal model expects %s.",
        "days",
        col("asof_date").cast("string"),
        rupees(F.round("rf_total"), 0),
        coalesce(rupees(F.round("seasonal_total"), 0), lit("nothing yet")),
    )
    has_forecast = col("days") > 0
    sources = when(has_forecast, lit(["revenue_forecasts"])).otherwise(array())
    return totals_df.withColumns(
        {
            "answer": when(has_forecast, answer).otherwise(NO_FORECAST_MESSAGE),
            "sources": sources,
        }
    )


def about_forecasts(forecasts: DataFrame) -> DataFrame:
    """Build the fact for total predicted revenue over the stored forecast horizon."""
    fact = _fact_struct("forecast", "rf_total", col("answer"), ["revenue_forecasts"])
    return _explode_facts(forecast_totals(forecasts).filter("days > 0"), fact)


def _ranking_facts(
    metrics_df: DataFrame, intent: str, name_col: str, source: str
) -> DataFrame:
    share = percent(col("revenue_share"))
    top_n_df = rank_top_n(
        metrics_df, [desc("revenue"), name_col], MAX_LISTED_ITEMS, "place"
    ).agg(
        F.max("revenue").alias("most"),
        _format_list_agg(
            "%s with %s (%s)",
            "place",
            name_col,
            rupees("revenue"),
            share,
            separator=", ",
        ).alias("names"),
    )
    answer = _format_text(f"The leading {intent} by revenue are %s.", "names")
    return _explode_facts(
        top_n_df.dropna(subset="most"), _fact_struct(intent, "most", answer, [source])
    )


def _format_list_agg(
    template: str, order_col: str, *values: Column | str, separator: str = ""
) -> Column:
    """Build an aggregate that concatenates one phrase per row, sorted by ``order_col``. Intended for small groups."""
    phrase = when(
        col(order_col).isNotNull(),
        struct(order_col, _format_text(template, *values).alias("phrase")),
    )
    return array_join(sort_array(collect_list(phrase))["phrase"], separator)


def _format_text(template: str, *values: Column | str) -> Column:
    return format_string(template, *values)


def _fact_struct(
    intent: str,
    value: Column | str,
    answer: Column,
    sources: Sequence[str],
    subject: Column | None = None,
) -> Column:
    return struct(
        lit(intent).alias("intent"),
        (lit("") if subject is None else subject.cast("string")).alias("subject"),
        as_double(value).alias("value"),
        answer.alias("answer"),
        lit(list(sources)).alias("sources"),
    )


def _explode_facts(metrics_df: DataFrame, *facts: Column) -> DataFrame:
    return metrics_df.select(inline(array(*facts)))
