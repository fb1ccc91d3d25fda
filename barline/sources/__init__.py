"""Table readers, the month-partitioned bar store, sinks and table creation."""
