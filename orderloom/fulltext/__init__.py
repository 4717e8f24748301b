"""Full-text indexes stored as regular tables, with word and phrase search."""
