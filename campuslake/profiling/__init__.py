"""Data profiling for inspecting source data before anything is built on it."""
