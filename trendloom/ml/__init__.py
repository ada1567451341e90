"""Fitting, saving, scoring and evaluating the soft-voting classifier."""
