"""Jobs that modify the warehouse, from individual load steps to the full nightly pipeline."""
