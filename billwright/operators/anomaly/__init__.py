"""Resource anomaly detection: feature vectors, scaling, isolation forests and segments."""
