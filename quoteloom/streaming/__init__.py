"""Streaming jobs.

Each job starts a query and returns it. By default the query processes all available data and stops; given a trigger
interval `every`, such as "30 seconds", it keeps running. Restarted with the same checkpoint, it resumes where it left off.
"""
