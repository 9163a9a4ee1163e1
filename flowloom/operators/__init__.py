"""DataFrame transformations used to compose the dataset recipes."""
