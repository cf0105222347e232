"""Generate sample data at any scale for development and load testing.

Every value is derived from the seed and the row id, so the same seed produces the same rows on any
cluster. Like the loading jobs, these jobs write to the store in ``store_dir`` or to a new copy of
``source``.
"""
