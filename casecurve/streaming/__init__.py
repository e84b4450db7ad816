"""Streaming and incremental jobs that keep tables current."""
