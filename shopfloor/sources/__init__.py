"""Table scans, exports, imports, snapshots and restores."""
