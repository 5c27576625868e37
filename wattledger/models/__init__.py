"""Market models: per-market regressions, forecasts, price shape clustering and regime detection."""
