"""The transaction mart, the five fraud rules, and the reports built on their hits."""
