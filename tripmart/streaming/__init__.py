"""Streaming staging: the batch staging rules applied as raw rows arrive."""
