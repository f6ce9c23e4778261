"""Drill-down analyses that support the reports, by hotel, guest, facility and calendar."""
