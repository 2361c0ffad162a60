"""Jobs: each module builds one family of tables from the stored tables."""
