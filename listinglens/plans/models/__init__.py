"""Models trained on the log: forecasts, expected ranks and exposure, clusters and ad effects."""
