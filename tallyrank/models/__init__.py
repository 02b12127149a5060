"""Models trained on word counts and the link graph."""
