"""Compact approximations of large results for charts: quantile sketches, distinct-count sketches and a stratified sample."""
