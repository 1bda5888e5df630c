"""Reports on traffic by device.

In all reports, the generic device has empty capabilities and a failed lookup has null ones, so
the two are grouped separately. Days and weeks are in UTC.
"""
