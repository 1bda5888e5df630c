"""Join, ordering and iteration strategies that keep tasks balanced on skewed data.

This package has no device-specific logic; the operators, reports and jobs are built on top of it.
"""
