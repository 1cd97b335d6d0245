"""Sources: stored tables, payload decoders, fetchers and JDBC scans."""
