"""Jobs that create and update the store.

A job reads its batch from ``source`` and updates the store in ``store_dir``. If that directory is
omitted or contains no shop yet, the job works on a new copy of the shop tables in ``source``. Each
job commits once (the daily load once per day), so batches become visible to readers atomically.
"""
