"""Graph analysis of fraud across accounts linked by shared devices."""
