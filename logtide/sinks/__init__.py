"""Writers: log folders and topics, partitioned table folders, JDBC tables."""
