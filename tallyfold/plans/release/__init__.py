"""Release jobs for public extracts, single editions and rebased releases."""
