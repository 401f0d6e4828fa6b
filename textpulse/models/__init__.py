"""TF-IDF features, the candidate grid, cross-validation and evaluation metrics."""
