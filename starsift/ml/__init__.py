"""Feature spaces, rating classifiers and hyperparameter search."""
