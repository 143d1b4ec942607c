"""Readers: named tables, text-dump folders, landed post files and the feed."""

from postline.sources.files import read_lines, read_posts, stream_landed_table
from postline.sources.tables import read_table

__all__ = ["read_lines", "read_posts", "read_table", "stream_landed_table"]
