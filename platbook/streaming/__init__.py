"""Structured Streaming jobs that read an input table as a file stream.

Each job processes all available data, stops, and returns its table. When restarted with the same ``output_dir`` it
resumes from its checkpoint, so it can run on a schedule; with ``poll_seconds`` it keeps running instead.
No job uses a watermark, because rows can arrive arbitrarily late.
"""
