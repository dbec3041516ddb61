"""Return-risk models for order lines, trained on earlier orders and evaluated on later ones."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    lit,
    weekday,
    zeroifnull,
)

from mandilake.business import IN_TRANSIT
from mandilake.functions.rates import as_double
from mandilake.learning import encoding
from mandilake.learning.features import return_features
from mandilake.learning.training import (
    Forest,
    Logistic,
    NeuralNetwork,
    run_trial,
    score,
)
from mandilake.operators.reshape import melt
from mandilake.sources.layout import RETURN_PREDICTIONS
from mandilake.sources.tables import Shop
from mandilake.sources.warehouse import Warehouse

CANDIDATES = {"logreg": Logistic(), "forest": Forest(trees=300)}
CHALLENGERS = {"mlp": NeuralNetwork()}

NUMERIC_INPUTS = (
    "prior_orders",
    "prior_returns",
    "prior_return_rate",
    "tenure_days",
    "days_since_last",
    "discount_pct",
    "log_price",
    "quantity",
    "category_rate",
    "brand_rate",
    "month",
)

_CURRENT_MODEL = "return-risk-model"


def train_and_score(
    warehouse: Warehouse, shop: Shop, split_date: date = encoding.SPLIT_DATE
) -> None:
    """Fit the candidate models, save the best one and overwrite the Gold predictions with its test set scores.

    Raises ``SingleClassError`` without making changes unless the train and test sets each contain both classes.
    """
    lines, levels = encoding.split_and_encode(return_features(shop), split_date)
    trial = run_trial(_build_examples(lines), "order_item_id", CANDIDATES)
    best_model_name = trial.winner()
    predictions = trial.scores.select(
        "order_item_id",
        "order_id",
        col("label").alias("is_returned"),
        col(f"p_{best_model_name}").alias("p_return"),
        lit(best_model_name).alias("model"),
        lit(trial.run_at).alias("scored_at"),
    )
    model_dir = f"models/return_risk/{trial.run_id}"
    with warehouse.transaction() as transaction:
        transaction.replace(RETURN_PREDICTIONS, predictions)
        trial.record(transaction, "return_risk")
        PipelineModel([trial.models[best_model_name]]).save(
            f"{warehouse.root}/{model_dir}/classifier"
        )
        levels.write.parquet(f"{warehouse.root}/{model_dir}/levels")
        transaction.save_bookmark(
            _CURRENT_MODEL, {"model": best_model_name, "folder": model_dir}
        )


def score_open_orders(warehouse: Warehouse, shop: Shop) -> DataFrame:
    """Predict the return risk of every in-transit order line using the saved model."""
    model_metadata = warehouse.bookmark(_CURRENT_MODEL)
    if model_metadata is None:
        raise LookupError(f"{warehouse.root} has no trained return-risk model")
    model_dir = f"{warehouse.root}/{model_metadata['folder']}"
    lines = encoding.encode(
        return_features(shop, (IN_TRANSIT,)),
        warehouse.spark.read.parquet(f"{model_dir}/levels"),
    )
    examples = lines.select("order_item_id", "order_id", _feature_vector())
    scored = score(PipelineModel.load(f"{model_dir}/classifier"), examples, "p_return")
    return scored.drop("inputs").withColumn("model", lit(model_metadata["model"]))


def propensity_by_segment(warehouse: Warehouse, shop: Shop) -> DataFrame:
    """Compute the mean stored prediction and the actual return rate for each customer, category and brand."""
    lines = (
        warehouse.read(RETURN_PREDICTIONS)
        .join(shop.orders.select("order_id", "customer_id"), "order_id")
        .join(shop.order_items.select("order_item_id", "product_id"), "order_item_id")
        .join(shop.products.select("product_id", "category", "brand"), "product_id")
    )
    segments = {
        "customer": col("customer_id"),
        "category": col("category"),
        "brand": col("brand"),
    }
    return (
        melt(
            lines, segments, "dimension", "segment", "is_returned", "p_return", "model"
        )
        .groupBy("dimension", "segment", "model")
        .agg(
            count("*").alias("lines"),
            F.sum("is_returned").alias("returned_lines"),
            avg("is_returned").alias("return_rate"),
            avg("p_return").alias("propensity"),
        )
        .select(
            "dimension",
            "segment",
            "lines",
            "returned_lines",
            "return_rate",
            "propensity",
            "model",
        )
    )


def compare_models(
    warehouse: Warehouse, shop: Shop, split_date: date = encoding.SPLIT_DATE
) -> DataFrame:
    """Evaluate the candidates and a neural network with an extra weekday feature, and store precision-recall curves."""
    lines, _ = encoding.split_and_encode(return_features(shop), split_date)
    trial = run_trial(
        _build_examples(lines, weekday("order_date")),
        "order_item_id",
        CANDIDATES | CHALLENGERS,
    )
    with warehouse.transaction() as transaction:
        trial.record(transaction, "return_model_comparison")
    pr_auc = col("average_precision").alias("pr_auc")
    return trial.results.select(
        "model", "train_rows", "test_rows", "base_rate", pr_auc, "roc_auc"
    )


def _build_examples(lines: DataFrame, *extra_features: Column) -> DataFrame:
    is_test = (col("split") == "test").alias("is_test")
    return lines.select(
        "order_item_id",
        "order_id",
        col("is_returned").alias("label"),
        is_test,
        _feature_vector(*extra_features),
    )


def _feature_vector(*extra_features: Column) -> Column:
    numeric_features = array(
        *[zeroifnull(as_double(value)) for value in (*NUMERIC_INPUTS, *extra_features)]
    )
    return concat(
        numeric_features,
        *[col(name).cast("array<double>") for name in encoding.ONE_HOT_ENCODED],
    ).alias("inputs")
