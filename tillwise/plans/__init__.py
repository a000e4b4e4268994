"""End-to-end jobs. Each job writes its tables to an output directory and returns them keyed by name."""
