"""Readers of landed tables and payloads, and the sinks that write results."""
