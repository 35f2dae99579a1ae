"""Fitting, scoring and evaluating demand models."""
