"""Writers and readers for datasets, fitted state and incremental tables.

Data is never overwritten or deleted. Every write goes to a new directory that becomes visible only once
it is marked complete, so readers never see partial output and a failed run cannot corrupt an earlier one.
"""
