"""Prediction and clustering over the record tables, using Spark ML where a model is fitted."""
