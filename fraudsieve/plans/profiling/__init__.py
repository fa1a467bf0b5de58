"""Data profiling: charts, measures, segments, devices and drift."""
