"""Batch jobs that read and write the warehouse, and the pipeline that orchestrates them."""
