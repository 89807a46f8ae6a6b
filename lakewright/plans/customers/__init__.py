"""Customer master data: CRM records, normalized contacts and a unified id across all systems."""
