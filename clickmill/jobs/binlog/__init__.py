"""Change data capture (CDC) jobs that process the business database's binlog."""
