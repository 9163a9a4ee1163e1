"""Streaming jobs that update tables as files and flows arrive. Each can be stopped at any point and resumed."""
