"""Prediction and clustering models: DataFrame feature pipelines, MLlib training, and scoring from stored models."""
