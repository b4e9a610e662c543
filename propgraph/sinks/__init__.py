"""Writers: saved result lines and staged, partitioned graph tables."""
