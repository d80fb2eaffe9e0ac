"""Readers and writers for table files, databases, text dumps, exports and persisted tables."""
