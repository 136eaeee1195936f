"""Table scans, landed-response readers and CSV sinks."""
