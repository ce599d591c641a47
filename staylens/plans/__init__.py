"""Session settings, table sinks and the runnable jobs."""
