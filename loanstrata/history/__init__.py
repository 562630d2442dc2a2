"""Longitudinal analyses of each loan's event history."""
