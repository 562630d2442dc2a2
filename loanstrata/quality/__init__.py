"""Data quality checks and audits for incoming data and each layer's transformations."""
