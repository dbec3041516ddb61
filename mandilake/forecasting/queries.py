"""Time series, backtest and forecast jobs on a dataset directory. Forecasts are stored in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.forecasting import backtest
from mandilake.sources.layout import REVENUE_FORECASTS, SELLER_FORECASTS
from mandilake.sources.tables import create_empty_df, read_shop
from mandilake.sources.warehouse import Warehouse
