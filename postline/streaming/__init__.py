"""The library's jobs as restartable Structured Streaming queries.

Streams read landed files (dump lines, posts, feed segments), keep only
bounded state (event-time watermarks close windows and expire keys), and
write to file sinks whose checkpoint makes each micro-batch land exactly
once, so a restart neither repeats nor loses output.
"""
