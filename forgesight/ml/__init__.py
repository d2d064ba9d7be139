"""Features, models and scoring for star growth, built on MLlib."""
