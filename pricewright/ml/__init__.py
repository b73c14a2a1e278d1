"""Spark ML estimators and models."""
