"""Baseline models for benchmarking the datasets: forests, a recurrent network and a temporal graph network."""
