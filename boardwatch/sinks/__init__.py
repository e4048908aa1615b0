"""Writers for result tables: relational (JDBC), search indices and files."""
