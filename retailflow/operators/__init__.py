"""Generic DataFrame operators: quality rules, change history, hierarchies, interval joins."""
