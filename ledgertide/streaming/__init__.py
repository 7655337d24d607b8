"""Structured Streaming jobs that incrementally maintain tables.

Sales can arrive months late and must still be counted, so no job uses a watermark. Each job keeps
its checkpoint and tables in one directory and resumes from it without losing or duplicating rows.
"""
