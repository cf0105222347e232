"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each job processes the available files in several micro-batches and then returns its table. Rerun it
with the same ``out_dir`` to resume, or pass ``every`` to keep it running. Results do not depend on
arrival order, batch boundaries or restarts. Late rows are never dropped, so there are no
watermarks. Lookup tables, such as products, are read as of the start of each batch.
"""
