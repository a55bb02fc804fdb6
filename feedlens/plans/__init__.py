"""Jobs: each reads the tables from a folder, runs operators with report parameters and returns a DataFrame.

Jobs that must leave state behind (rollup tables, outboxes, quarantine, CSV exports) write it
under a folder they are given, or under a fresh folder in the shared work area.
"""
