"""Column-level functions: text cleaning, dates, links and HTML escaping."""
