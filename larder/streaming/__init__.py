"""Structured Streaming jobs over the review log and incoming uploads."""
