"""Bike-station feeds: polling, validation, date-partitioned history and service reports."""
