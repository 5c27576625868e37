"""Reusable DataFrame transformations that tolerate key skew.

They follow two rules. Raw rows are aggregated before sorting, so duplicates are combined map-side.
Windows over a market's full history only process daily rows or block summaries; half-hourly rows
are sorted within blocks of a few weeks.
"""
