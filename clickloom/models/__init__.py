"""Models trained on recorded traffic: classification, segmentation, anomaly scoring and synthetic data generation."""
