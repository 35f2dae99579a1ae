"""Readers and writers for trips, zones, forecasts and stored summary tables."""
