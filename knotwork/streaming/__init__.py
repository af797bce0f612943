"""Incrementally update tables from streams of nodes, edges and requests.

Each function processes all available data and returns the resulting table. Calling it again with
the same folder resumes from where it stopped, even after a crash. Late rows are never dropped, so
no watermarks are used.
"""
