"""Ingest market data API responses and downloaded quote files into the staging tables and commodity dimension."""
