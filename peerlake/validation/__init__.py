"""Data-quality jobs. Each checks one integrity rule over whole tables and lists the violations."""
