"""Connectivity and shortest-path algorithms for batches of graphs of any size."""
