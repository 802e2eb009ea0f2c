"""Structured Streaming jobs that read from a landing zone.

Each call processes all available data and returns; the next call resumes from the checkpoint in the job's
output directory. A request can be amended years later, so no job sets a watermark or drops late data.
"""
