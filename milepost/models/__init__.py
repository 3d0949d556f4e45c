"""Spark ML models trained on historical data. Each model is saved after training and loaded for scoring."""
