"""Structured Streaming jobs that update tables incrementally as source files arrive.

The jobs do not use watermarks, because rows may arrive months late, lack an event time or be redelivered at any time.
Every job can be stopped at any point and resumed from its checkpoint without losing or duplicating rows.
"""
