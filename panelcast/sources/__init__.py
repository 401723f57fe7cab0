"""Table readers, staging writers and report files."""
