"""NumPy and Arrow routines that run inside tasks, each on a bounded batch of rows.

Import their names directly: tasks receive them by value, and a module would travel whole.
"""
