"""Reports on products that need reordering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from mandilake.business import DEFAULT_POLICY, Policy, require_between
from mandilake.lakehouse.marts import latest_stock
from mandilake.operators.ordering import rank_top_n
from mandilake.sources.tables import Shop


def count_critical_stock(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row with ``stock_critical``, the number of products whose latest stock is critical.

    The count includes products that are missing from the products table.
    """
    return latest_stock(shop.inventory, policy).agg(
        count_if("is_stock_critical").alias("stock_critical")
    )


def build_reorder_list(
    shop: Shop, limit: int = 50, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return up to ``limit`` products with critical stock, ranked by lowest stock. Unknown products are excluded."""
    require_between("limit", limit, 1, 200)
    critical_df = (
        latest_stock(shop.inventory, policy)
        .filter("is_stock_critical")
        .join(shop.products, "product_id")
        .select(
            "product_id",
            "category",
            "brand",
            "current_price",
            "latest_stock",
            "latest_snapshot_date",
        )
    )
    ranked_df = rank_top_n(
        critical_df, ["latest_stock", "product_id"], limit, "reorder_rank"
    )
    return ranked_df.select("product_id", "reorder_rank", *critical_df.columns[1:])
