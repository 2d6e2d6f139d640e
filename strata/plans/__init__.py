"""End-to-end jobs: the layered pipeline, the table-change examples and the reports."""
