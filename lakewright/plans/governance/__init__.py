"""Data lake governance: masking, column statistics and lineage."""
