"""Models built on loan histories: outcome prediction, segmentation, anomaly detection and loss estimation."""
