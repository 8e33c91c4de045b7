"""Structured Streaming jobs over landing folders of delivered files.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to an output partition named after the batch id, replacing that
partition if the batch is run again.  A job stopped at any point and started
again with the same folders therefore neither loses nor double-counts rows.
"""
