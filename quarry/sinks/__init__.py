"""Sinks: JSON Lines landing files and date-partitioned catalog tables."""
