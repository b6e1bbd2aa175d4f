"""Fleet jobs composed from the generic operators: Silver, Gold, refresh and reports."""
