"""Structured Streaming jobs that incrementally update tables as files arrive.

Reports can arrive weeks late, so the jobs use no watermarks and never drop late rows. Results do not
depend on arrival order, batch size or restarts.
"""
