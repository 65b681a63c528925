"""Batch jobs that write outputs: individual refresh stages, the full refresh and the multi-branch refresh."""
