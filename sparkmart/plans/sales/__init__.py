"""Revenue reports and basket analysis."""
