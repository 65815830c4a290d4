"""Machine learning models trained on data from all clubs."""
