"""Structured Streaming jobs that incrementally update stored tables as files land in an extract.

Each call processes all files added since the last call with the same output, then returns the
stored result. No job sets a watermark, because late rows must never be dropped.
"""
