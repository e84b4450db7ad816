"""Readers for wide series and the daily report feed."""
