"""Return-risk and churn models: leakage-free features, Spark ML classifiers and exact evaluation metrics."""
