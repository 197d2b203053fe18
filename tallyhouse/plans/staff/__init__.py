"""Staff pay reports, directories and demographics table maintenance."""
