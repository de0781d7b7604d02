"""Jobs: whole plans from source extracts or stored layers to results and stored tables."""
