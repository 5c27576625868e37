"""Historical reporting: price versions, point-in-time metrics and gap-filled time series."""
