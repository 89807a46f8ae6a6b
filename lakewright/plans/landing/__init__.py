"""Landing zone diagnostics: file inventory and data profiling."""
