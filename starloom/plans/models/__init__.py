"""Prediction, forecasting and clustering. Models are trained with Spark ML on earlier data and score later data."""
