"""Generic DataFrame operators; column names are parameters, nothing is fleet-specific."""
