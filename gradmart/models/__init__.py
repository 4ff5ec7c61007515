"""Deterministic models for imputation, clustering and forecasting."""
