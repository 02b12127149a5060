"""Building, ranking and analysing the page link graph."""
