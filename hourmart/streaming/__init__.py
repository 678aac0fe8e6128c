"""Streaming queries that incrementally update published tables from entry and change log files.

Timesheets can arrive months late, so no stream uses a watermark and late data is never dropped.
"""
