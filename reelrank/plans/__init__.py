"""Batch jobs. Each publishes its outputs atomically, so it is safe to rerun if interrupted."""
