"""System buy price analytics: intraday shape, volatility, spikes and negative price episodes."""
