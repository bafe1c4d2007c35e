"""Readers and writers for files, tables, databases and object stores.

Existing files are never deleted or overwritten. To replace data, new files are written alongside
the old ones, and the table's version or location is updated to point to them.
"""
