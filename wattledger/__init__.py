"""Half-hourly power-market ingestion, fact tables and analytics on Apache Spark."""

__version__ = "0.1.0"
