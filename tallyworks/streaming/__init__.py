"""Streaming monitors that update tables incrementally as files arrive."""
