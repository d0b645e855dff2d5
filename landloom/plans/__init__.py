"""End-to-end jobs. Each reads its inputs, writes its output tables, and logs and returns a report."""
