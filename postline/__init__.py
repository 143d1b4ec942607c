"""Windowed analytics over streams and tables of short text posts, on Spark.

The library ingests posts and text dumps, filters, samples and archives them,
ranks the most repeated lines and trending hashtags over sliding windows, and
computes windowed statistics of the text.  Every operator is a function from
DataFrame to DataFrame, so a backfill over a table and a live stream share the
same definitions.

Subpackages:

- ``functions``: column expressions (UTF-16 length, character sums, terms,
  hashtags, JSON serialisation, repeatable sampling).
- ``sources``: readers for text-dump folders, landed post files and the raw
  feed.
- ``operators``: row-level and windowed operators (filters, samplers, window
  counts, ranking, statistics, approximate summaries).
- ``sinks``: text dumps, per-bucket archives and report tables.
- ``plans``: whole jobs (the analyser, the collector, the feed parser) over
  tables.
- ``streaming``: the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
