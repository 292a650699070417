"""End-to-end batch jobs that import, load, export and publish entire datasets."""
