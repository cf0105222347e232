"""Jobs that derive tables from the store for downstream consumers.

Each job publishes to the :class:`~cartmill.sources.store.Store` in ``out_dir``, or to a new scratch
directory, in a single commit, and returns the result read back from there.
"""
