"""Native column expressions (no UDFs) for text parsing, settlement times, fuels, costs and spreads."""
