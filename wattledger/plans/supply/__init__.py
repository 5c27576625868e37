"""Reports on generation, wind and demand, and their effect on prices."""
