"""DataFrame-to-DataFrame operators over trips, zones and saved reports."""
