"""Models of pay, roles and hiring volume. Each is fitted in a small, fixed number of passes over the postings."""
