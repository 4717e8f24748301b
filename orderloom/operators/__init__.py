"""Generic DataFrame operators with no portal-specific logic, such as merging, pagination and row numbering."""
