"""Report plans: each composes operators into one declarative DataFrame plan."""
