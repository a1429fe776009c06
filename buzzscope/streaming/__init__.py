"""Structured Streaming jobs that keep statistics and profiles current while
collected files arrive."""
