"""End-to-end batch jobs that read an input and write files to an output directory.

Jobs never overwrite or delete existing data; use a separate output directory for each run. Reports
go to the ``ledgertide`` logger.
"""
