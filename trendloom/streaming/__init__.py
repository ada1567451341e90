"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, and returns a writer that the caller
starts with a trigger of their choice. Quotes can be revised weeks later and late data must not be
dropped, so state is kept in tables rather than in watermarked streaming state. The checkpoint is
stored next to those tables, so restarting with the same directory resumes without data loss or
duplicates.
"""
