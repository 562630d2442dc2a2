"""Analyses of the current loan portfolio and additional views of the cohort mart."""
