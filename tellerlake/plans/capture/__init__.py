"""Change data capture (CDC): decoding, monitoring, merging into tables and producing snapshots."""
