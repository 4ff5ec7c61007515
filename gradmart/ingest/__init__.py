"""Ingestion of cost files and search responses into typed rows."""
