"""Pattern detection for data science: customer clustering and purchase graph analysis."""
