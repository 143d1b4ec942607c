"""Writers: text dumps, per-bucket archives, report and keyed tables."""
from postline.sinks.tables import merge_by_key, read_latest

__all__ = ["merge_by_key", "read_latest"]
