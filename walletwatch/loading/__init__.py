"""Jobs that load, repair and audit the warehouse."""
