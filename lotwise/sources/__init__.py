"""Sources and sinks: typed table scans, request decoding, extracts, exports."""
