"""Table and lake access: readers, partitioned writes, windows, reference data."""
