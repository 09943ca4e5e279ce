"""MLlib random forests: training, cross-validated hyperparameter search, and model persistence."""
