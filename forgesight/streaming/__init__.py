"""Structured Streaming jobs that incrementally update tables as polled data arrives."""
