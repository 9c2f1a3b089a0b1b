"""Streaming tables that are updated incrementally as source files arrive.

Rows may arrive weeks late and are never dropped, so these streams have no watermark. Results are
independent of arrival order and batch boundaries, and a stopped stream resumes without losing
or duplicating rows.
"""
