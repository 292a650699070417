"""Read-only reports on the programme.

Every report takes a session and a source (a folder of tables, a store or `Tables`) and returns an
unordered DataFrame. Reports accept unvalidated records: strings are compared exactly, and resent
rows are deduplicated.
"""
