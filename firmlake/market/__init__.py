"""Reports on the current register: targets, segments, capital and partners."""
