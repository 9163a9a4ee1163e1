"""The four dataset recipes, their fitted state, and the resumable jobs that write the datasets."""
