"""Structured Streaming jobs: incremental file sync, a continuously updated extract
and publishing staged uploads as they arrive. Every job keeps its progress in a
checkpoint folder, so a restart neither repeats nor loses input."""
