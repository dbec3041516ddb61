"""Feature queries and model runs for a dataset directory. Model runs write to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandilake.business import FINAL_STATUSES, RETURNED
from mandilake.functions.rates import has_status
from mandilake.learning import encoding, return_risk
from mandilake.operators.reshape import with_grand_totals
from mandilake.sources.layout import CHURN_SCORES, RETURN_PREDICTIONS
from mandilake.sources.tables import create_empty_df, read_shop
from mandilake.sources.warehouse import Warehouse
