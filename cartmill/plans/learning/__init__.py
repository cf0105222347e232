"""Models trained on the shop's historical data.

Each prediction job trains only on data before its ``cutoff`` and is evaluated on later data. It
publishes its model, its predictions and a one-row ``<job>_quality`` metrics table to ``out_dir``.
"""
