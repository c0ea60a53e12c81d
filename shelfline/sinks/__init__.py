"""Data lake sinks: output locations and overwrite behaviour on reruns."""
