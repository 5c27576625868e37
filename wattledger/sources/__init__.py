"""I/O for stored feeds, JSON responses, CSV quotes, the market data API and tables."""
