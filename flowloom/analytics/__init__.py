"""Data quality reports on inputs, splits and graphs, used to check that a dataset is suitable for training."""
