"""DataFrame operators: tweets, feeds, keyword search, counts and rankings,
graph and sketch analytics."""
