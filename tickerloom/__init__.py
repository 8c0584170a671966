"""Cleaning, feature engineering, training and scoring for market time series, on Spark."""

__version__ = "0.1.0"
